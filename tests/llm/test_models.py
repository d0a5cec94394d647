"""Language and toxicity models on held-out made-up text; licence templates on made-up notices."""

import random

import numpy as np
from pyspark.sql import functions as F

from newsmill.llm import language, licenses, toxicity
from tests.llm.odd_rows import odd_documents

SYLLABLES = {"en": "the ing ou th er an wh st", "de": "sch keit ung ein ver ber ü der", "es": "ción os ado mente ll ñ que ar"}


def made_up(lang, words, rng):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


def test_languages_and_mixtures(spark):
    rng = random.Random(3)
    rows = [(i, made_up(lang, rng.randint(5, 80), rng), lang) for i in range(300) for lang in SYLLABLES]
    docs = spark.createDataFrame(rows + [(-1, None, "en"), (-2, "12 !", None)], "doc_id long, text string, lang string")
    model = language.train_language_model(docs)
    mixed = made_up("en", 70, rng) + " " + made_up("es", 30, rng)
    new = [(i, made_up(lang, 12, rng), lang) for i in range(60) for lang in SYLLABLES] + [(900, mixed, "en"), (901, None, "und"), (902, "4 5 .", "und")]
    found = language.identify_languages(spark.createDataFrame(new, docs.schema), model).collect()
    right = [r.lang_pred == row[2] for r, row in zip(found, new)]
    assert sum(right) / len(right) > 0.97 and all(right[-3:])
    assert found[-3].languages == ["en", "es"] and 0.6 < found[-3].shares[0] < 0.8 and found[-1].score == 0


def test_short_foreign_passages_stay_among_many_languages():
    rng = np.random.default_rng(7)
    texts = ["".join(map(chr, 0x4E00 + 100 * i + rng.integers(0, 9, 4000))) for i in range(20)]  # each language has its own letters
    likelihood = np.log([np.bincount(language._trigrams(text)[0], minlength=1 << language.GRAM_BITS) + 0.5 for text in texts])
    model = language.LanguageModel([f"l{i:02}" for i in range(20)], likelihood.astype(np.float32) - 9, np.full(20, 0.05))
    words = lambda text, n: " ".join(text[5 * i : 5 * i + 5] for i in range(n))
    assert language.language_mixture(words(texts[3], 60), model).languages == ["l03"]
    assert language.language_mixture(words(texts[3], 60) + " " + words(texts[8], 2), model).languages == ["l03", "l08"]


def test_rare_languages_are_learned_from_all_their_rows(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_TRAINING_ROWS", 50)
    rng = random.Random(6)
    langs = ["en"] * 1000 + ["de"] * 995 + ["es"] * 5
    docs = spark.createDataFrame([(i, made_up(lang, 40, rng), lang) for i, lang in enumerate(langs)], "doc_id long, text string, lang string")
    model = language.train_language_model(docs)
    assert model.languages == ["de", "en", "es"] and model.prior.tolist() == [0.4975, 0.5, 0.0025]
    assert all(language.language_mixture(made_up("es", 40, rng), model).languages[0] == "es" for _ in range(20))


def test_languages_of_odd_rows_and_without_training(spark):
    docs = odd_documents(spark)
    model = language.train_language_model(docs)
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, model).collect()}
    assert [found[i] for i in (3, 4, 5)] == ["und"] * 3 and set(found.values()) <= {"en", "fr", "und"}
    assert language.drop_unclear_languages(docs, model).columns == docs.columns
    nothing = language.train_language_model(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}


def test_toxicity_of_held_out_text(spark):
    rng = random.Random(4)
    bad = ["blorkish", "snarfle", "grubwit"]  # stand for insults, made up for this test
    texts = []
    for i in range(600):
        words = made_up("en", rng.randint(20, 90), rng).split()
        if i % 3 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(bad))
        texts.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(docs.where("doc_id < 400").drop("toxic"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    scored = docs.where("doc_id >= 400").select("toxic", toxicity.toxicity_of(F.col("text"), model, spark).alias("s")).collect()
    assert sum((r.s >= 0.3) == bool(r.toxic) for r in scored) / len(scored) > 0.95
    odd = odd_documents(spark).select("doc_id", toxicity.toxicity_of(F.col("text"), model, spark).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd)


def test_toxic_phrases_of_ordinary_words(spark):
    rng = random.Random(5)
    phrases = ["take your old things home tonight", "we all know where you live", "nobody here would miss you now"]  # made up for this test
    texts = []
    for i in range(900):
        words = made_up("en", rng.randint(20, 90), rng).split()
        chosen = rng.choices(phrases, k=2)
        for part in chosen if i % 3 == 0 else " ".join(chosen).split():
            words.insert(rng.randrange(len(words)), part)
        texts.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(docs.where("doc_id < 600").drop("toxic"), docs.where("doc_id < 600").select("doc_id", "toxic"))
    scored = docs.where("doc_id >= 600").select("toxic", toxicity.toxicity_of(F.col("text"), model, spark).alias("s")).collect()
    assert sum((r.s >= 0.5) == bool(r.toxic) for r in scored) / len(scored) > 0.9


def test_all_toxic_words_are_learned(spark):
    letters = "bcdfghklmnprstvz"
    bad = [f"{a}o{b}u{c}" for a in letters for b in letters for c in "xq"]  # stand for insults, made up for this test
    texts = [(i, "good day " + " ".join(bad if i % 2 else ["to", "you"]), i % 2) for i in range(120)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert set(bad) <= set(model.toxic.decode().split())


def test_licence_notices(spark):
    texts = {
        "Released under the MIT License.": (5, 1, 3, 3, "mit", "mit,mit-notice"),
        "licensed under the\nApache License, Version 2.0!": (8, 1, 3, 3, "apache", "apache,apache-notice"),
        "Licensed beneath the Apache License": (5, 1, 3, 3, "apache", "apache"),
        "mit  licence; MIT-license mit license": (6, 2, 2, 4, "mit", "mit"),
        "": (0, 0, None, None, "", ""),
        None: (0, 0, None, None, "", ""),
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = docs.select("text", licenses.licences_of(F.col("text")).alias("f")).select("text", "f.*").collect()
    assert {r.text: tuple(r)[1:7] for r in found} == texts


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included
in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution. {}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following acknowledgement:
This product includes software developed by the organization. 4. """


def test_terms_are_compared_to_their_end():
    find = licenses.LicenceFinder(licenses.PHRASES, licenses.TEMPLATES).find
    assert find(MIT)[5] == "mit-opening,mit-terms" and find(MIT)[6] > 0.99
    # Conditions altered for this test.
    assert find(MIT.replace("sublicense, and/or sell", "and sublicense"))[5:] == ("mit-opening", 0.5)
    assert find(BSD.format(""))[5] == "bsd-2-clause,bsd-notice"
    assert find(BSD.format("3. " + NAMES))[5] == "bsd-3-clause,bsd-notice"
    assert find(BSD.format(ADVERTISING + NAMES))[5] == "bsd-4-clause,bsd-notice"
    assert find(BSD.format("3. Military use is forbidden."))[5:] == ("bsd-notice", 0.5)


def test_template_regions():
    automaton = licenses.compile_template("may copy <<beginOptional>>and sell <<endOptional>>the <<var;max=2>> freely")
    accepts = lambda text: licenses.match_from(automaton, text.encode().split(), 0)
    assert accepts("may copy the work freely now") == 5 and accepts("may copy and sell the freely") == 6
    assert accepts("may copy and the work freely") is None and accepts("may copy the a b c freely") is None
