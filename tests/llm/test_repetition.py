import re
from collections import Counter

from reviewlake.llm.repetition import low_quality, measures

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def expected(text, lengths):
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    chars = sum(map(len, words))

    def covered(n):
        if n == 1:
            return [k > 0 and w == words[k - 1] for k, w in enumerate(words)]
        grams = [tuple(words[k : k + n]) for k in range(len(words) - n + 1)]
        often = Counter(grams)
        marks = [False] * len(words)
        for k, gram in enumerate(grams):
            if often[gram] > 1:
                marks[k : k + n] = [True] * n
        return marks

    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    copies = [line for k, line in enumerate(lines) if line in lines[:k]]
    symbols = sum(c in "#*$%&|<>" for c in text)
    shares = [sum(len(w) for w, c in zip(words, covered(n)) if c) for n in lengths]
    return (len(words), chars, symbols, len(copies), sum(covered(5)), sum(map(len, copies)), len(text), shares)


def test_measures_match_a_plain_count(spark):
    base = "the quick Brown fox jumps over the lazy dog. "
    texts = [
        None, "", " \n\t\n ", "one", "a b c d e", "\n\na\n\n a\na\na \n", base * 3, base + base.lower(), base.upper() + base,
        "naïve café № 5 | # $ é é é é é é é é é é é", "x y z w v\nx y z w v\r\nx y z w v", "la la la la la la la la",
        "long" * 5000 + " " + "long" * 5000, (base * 400 + "\n") * 2, "Aa aA Aa aA Aa aA aa AA", "a b c d e", "a b c d e",
    ]
    lengths = (1, 2, 5, 10)
    rows = [(k, text, "clash") for k, text in enumerate(texts)]
    found = measures(spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3), lengths)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {k: expected(t, lengths) for k, t in enumerate(texts)}


def test_verdict_drops_repetition_and_symbols_only(spark):
    prose = " ".join(f"word{k * k % 97} and{k}" for k in range(60))
    rows = [
        (1, prose, False),
        (2, None, False),
        (3, "so so we we are are here here now now", True),
        (4, prose + "\n" + prose, True),
        (5, " | ".join(prose.split()), True),
        (6, prose + " " + "buy it now and save more today " * 2, False),
    ]
    found = measures(spark.createDataFrame(rows, "doc_id long, text string, dropped boolean"))
    found = {r.doc_id: r.dropped for r in found.select("doc_id", low_quality().alias("dropped")).collect()}
    assert found == {k: dropped for k, _, dropped in rows}


def test_table_without_rows(spark):
    assert measures(spark.createDataFrame([], "doc_id long, text string")).collect() == []
