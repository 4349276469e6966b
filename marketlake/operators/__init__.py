"""DataFrame -> DataFrame operators; none reads the clock or writes."""
