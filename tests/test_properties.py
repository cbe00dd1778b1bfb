"""Property tests: the text expressions against a plain-Python statement of
the same rules, on generated texts (accents, decomposed accents, digits,
underscores, punctuation, negators, repeats)."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newslake.functions.sentiment import sentiment_label, sentiment_parts, sentiment_score
from newslake.functions.text import keyword_tokens, top_terms
from tests.conftest import TEST_NEGATORS, TEST_POLAR, TEST_STOP_WORDS

# Python's \w is letters, digits and underscore, as the word rule says.
WORD = re.compile(r"\w+")

# Words the generated texts are made of, made up for the test.
VOCABULARY = sorted(TEST_POLAR) + TEST_NEGATORS + TEST_STOP_WORDS + [
    "chip", "Chip", "CHIP", "nuvem", "rede", "dados", "web3", "foo_bar", "5G", "guarda-chuva", "inovação",
    "éxito", "ab", "xyz", "Não", "ÓTIMO",
]
SEPARATORS = [" ", "  ", ", ", ". ", "!", "\n", "\t", " - ", "(", ")"]

texts = st.lists(st.tuples(st.sampled_from(VOCABULARY), st.sampled_from(SEPARATORS)), max_size=25).map(
    lambda parts: "".join(w + s for w, s in parts)
)


def python_sentiment(text):
    if text is None or text == "":
        return 0.0, "Indeterminado"
    m = n = 0
    prev = None
    for w in WORD.findall(text.lower()):
        if w in TEST_POLAR:
            m += (-5 if prev in TEST_NEGATORS else 10) * TEST_POLAR[w]
            n += 1
        prev = w
    label = "Positivo" if m > 100 * n else "Negativo" if m < -100 * n else "Neutro"
    return (m / (1000 * n) if n else 0.0), label


def python_tokens(text):
    if text is None:
        return []
    return [w for w in WORD.findall(text.lower()) if re.fullmatch("[a-z]{3,}", w) and w not in TEST_STOP_WORDS]


def python_top(tokens, n=5):
    counts = Counter(tokens)
    first = {}
    for i, t in enumerate(tokens):
        first.setdefault(t, i)
    return sorted(counts, key=lambda t: (-counts[t], first[t]))[:n]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(texts, st.just(""), st.none()), min_size=40, max_size=40))
def test_text_expressions_follow_the_rules(spark, lexicon, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string").withColumn("p", sentiment_parts(F.col("t"), lexicon))
    rows = df.select(
        "t",
        sentiment_score(F.col("t"), F.col("p")["m"], F.col("p")["n"]).alias("score"),
        sentiment_label(F.col("t"), F.col("p")["m"], F.col("p")["n"]).alias("label"),
        keyword_tokens(F.col("t"), TEST_STOP_WORDS).alias("tokens"),
    ).withColumn("top", top_terms(F.col("tokens"), 5)).collect()
    for r in rows:
        score, label = python_sentiment(r["t"])
        assert abs(r["score"] - score) < 1e-6 and r["label"] == label, r["t"]
        assert r["tokens"] == python_tokens(r["t"]), r["t"]
        assert r["top"] == python_top(python_tokens(r["t"])), r["t"]
