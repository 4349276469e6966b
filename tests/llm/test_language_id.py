"""Language identification on languages made up for the test."""

import random

from marketlake.llm.language_id import SAMPLE_DOCUMENTS, UNKNOWN, LanguageModel, identify, learn_languages

SYLLABLES = {"aa": "ba ko mi ru ta ne so", "bb": "sch ein cht ung er ach ist", "cc": "quo ille eau que ent oux is"}


def text(language, pick, words=40):
    parts = SYLLABLES[language].split()
    return " ".join("".join(pick.choices(parts, k=pick.randint(1, 4))) for _ in range(words))


def test_held_out_texts_and_odd_rows(spark):
    pick = random.Random(3)
    known = [(i, text(lang, pick), lang) for i, lang in enumerate(list(SYLLABLES) * 20)]
    known += [(900, None, "aa"), (901, "ba ko", None)]
    model = learn_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    new = [(i, text(lang, pick), lang) for i, lang in enumerate(list(SYLLABLES) * 20)]
    new += [(100, "  ".join(text("bb", pick) for _ in range(500)), "bb")]
    odd = [(200, None, "und"), (201, "", "und"), (202, "12 + 3 = 15!", "und")]
    rows = spark.createDataFrame([(*r, 7) for r in new + odd], "doc_id long, text string, wanted string, score int")
    got = identify(rows, model).collect()
    assert len(got) == len(new + odd)
    assert all(r.lang_pred == r.wanted and 0 <= r.score <= 1 for r in got)
    assert all(r.score == 0 for r in got if r.wanted == "und")


def test_many_letters_and_scripts(spark):
    pick = random.Random(4)
    # Made up for the test: words of random letters, in five small alphabets and two of 1,000 letters.
    scripts = {"ar": (0x0621, 26), "el": (0x03B1, 17), "hy": (0x0561, 38), "ka": (0x10D0, 33), "ru": (0x0430, 32)}
    scripts |= {"ja": (0x4E00, 1000), "zh": (0x5000, 1000)}

    def rows(texts):
        out = []
        for lang, (first, n) in scripts.items():
            words = ["".join(chr(first + pick.randrange(n)) for _ in range(3)) for _ in range(150)] if texts > 5 else known[lang]
            known[lang] = words
            out += [(len(out) + i, " ".join(pick.choices(words, k=60)), lang) for i in range(texts)]
        return spark.createDataFrame(out, "doc_id long, text string, lang string")

    known = {}
    model = learn_languages(rows(20))
    assert all(r.lang_pred == r.lang and r.score > 0.3 for r in identify(rows(5), model).collect())


def test_learns_from_whole_texts(spark):
    pick = random.Random(6)
    header = "this notice opens every text and says nothing of its language " * 30
    known = [(i, header + text(lang, pick, 600), lang) for i, lang in enumerate(list(SYLLABLES) * 10)]
    model = learn_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    rows = spark.createDataFrame([(i, text(lang, pick), lang) for i, lang in enumerate(list(SYLLABLES) * 10)], "doc_id long, text string, lang string")
    assert all(r.lang_pred == r.lang and r.score > 0.2 for r in identify(rows, model).collect())


def test_all_sampled_texts_share_the_automaton():
    texts = [chr(0x4E00 + i) * 1400 + " " for i in range(SAMPLE_DOCUMENTS)]
    assert (LanguageModel({"zh": texts}).columns > UNKNOWN).sum() == SAMPLE_DOCUMENTS


def test_nothing_learned(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = learn_languages(empty)
    assert identify(empty, model).count() == 0
    assert identify(spark.createDataFrame([(1, "word")], "doc_id long, text string"), model).first().lang_pred == "und"
