import re
from collections import Counter

from strata.llm.host_rules import beta_prior, judge_by_host

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    """The statistics, counted plainly."""
    words = WORDS.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


# Made-up texts.
TEXTS = [None, "", "  \t\n", "one", "a b a b a b a b", "x\ny\nx\n \n x\n", "é ü|é ü|é ü #", "a a a a", "l1 w\r\nl1 w\r\n",
         " ".join(f"w{i % 40}" for i in range(200)), " ".join(f"w{i}" for i in range(300)), "    z",
         " ".join(f"w{i * i % 61}" for i in range(500)), "word " * 3000, "p q r s p q r t q r s"]


def test_statistics_and_verdicts(spark):
    rows = [(i, None if i % 4 == 0 else f"h{i % 3}", t, "x", True) for i, t in enumerate(TEXTS)]
    rows.append(rows[9])
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_words string, kept boolean")
    out = judge_by_host(docs).collect()
    assert len(out) == len(rows)
    for r in out:
        want = counts(TEXTS[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.doc_id
        assert r.base_failed == (want[0] < 50 or 2 * want[4] > want[0])
        assert not (r.base_failed and r.kept)


def test_host_decides_on_borderline_documents(spark):
    clean = " ".join(f"w{i}" for i in range(80))
    shouted = clean.upper()
    rows = [(i, "tidy", clean) for i in range(600)] + [(1000, "tidy", shouted)]
    rows += [(2000 + i, "mixed", shouted if i % 2 else clean) for i in range(100)]
    rows += [(3000 + i, "junk", clean if i == 0 else "a a a a") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    kept = {r.doc_id for r in judge_by_host(docs).collect() if r.kept}
    assert 1000 in kept, "a single exception on a tidy host is forgiven"
    assert kept & set(range(2000, 2100)) == set(range(2000, 2100, 2))
    assert 3000 not in kept, "a host that nearly always fails is blocked"
    assert set(range(600)) <= kept


def test_empty_table(spark):
    assert judge_by_host(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0


def test_prior_follows_the_spread_of_hosts():
    alike = beta_prior(1000, 100_000, 10, 100, 10 * 10 * 10 / 100)
    apart = beta_prior(1000, 100_000, 10, 100, 100 * 100 / 100)
    assert sum(alike) > sum(apart) and abs(alike[0] / sum(alike) - 0.1) < 1e-9
