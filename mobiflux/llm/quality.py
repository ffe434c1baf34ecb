"""Quality rules judged per document and per host.

A document fails outright when it is very short or mostly repeats itself. The
softer rules (symbols, word length, repeated lines) misfire on documents near
their limits, so the document's host decides how strictly they are applied: on a
host that never fails only documents far beyond a limit go, on one that fails
often everything beyond it. Each host's failure rate is shrunk towards the rate
of all hosts with a beta prior fitted to the hosts themselves, so hosts with few
documents are not judged on them alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflux.llm.common import column_bytes, map_batches, salted_join
from mobiflux.session import stored

MIN_WORDS = 50
MAX_REPEATED_WORDS = 0.5  # share of words in repeated three-word windows
MAX_SYMBOLS = 0.1  # symbols per word
WORD_LENGTHS = (3.0, 10.0)  # mean characters per word
MAX_REPEATED_LINES = 0.3  # share of lines equal to an earlier one
MAX_HOST_FAILURES = 0.5  # shrunk failure rate from which a host gets no leeway
MOST_LEEWAY = 2.0  # times a soft limit that a document of a host without failures may reach

_SYMBOLS = b"#*$%&|<>"
_NOT_WORD_STARTS = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))  # white space and UTF-8 continuation bytes
_FACTS = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs at least twice."""
    n = len(words)
    if n < 4:
        return 0
    code = dict(zip(words, range(n), strict=True))
    ids = np.fromiter(map(code.__getitem__, words), np.int64, n)
    pairs = ids[:-2] * n + ids[1:-1]
    if n > 2_000_000:  # keep the combined key within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, times = np.unique(pairs * n + ids[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    hit = np.zeros(n, bool)
    for k in range(3):
        hit[k : n - 2 + k] |= again
    return int(hit.sum())


def text_facts(text: bytes | None) -> tuple[int, int, int, int, int, int]:
    text = text or b""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return (
        len(words),
        len(text.translate(None, _NOT_WORD_STARTS)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def document_facts(docs: DataFrame, doc_id: str = "doc_id", host: str = "source", text: str = "text") -> DataFrame:
    """One row of counts per document; a NULL text counts as empty."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), F.col(text).alias("text"))
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

    def run(batches):
        for batch in batches:
            facts = np.array([text_facts(x) for x in column_bytes(batch, "text")], np.int64).reshape(-1, len(names))
            yield {"doc_id": batch["doc_id"], "host": batch["host"], **{n: facts[:, k] for k, n in enumerate(names)}}

    types = dict(rows.dtypes)
    return map_batches(rows, run, f"doc_id {types['doc_id']}, host {types['host']}, {_FACTS}")


def base_failure() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_WORDS * F.col("n_words"))


def soft_failure(leeway: Column | None = None) -> Column:
    """Whether a document exceeds a soft limit, or ``leeway`` times that limit."""
    low, high = WORD_LENGTHS
    times = F.lit(1.0) if leeway is None else leeway
    return (
        (F.col("n_symbols") > times * MAX_SYMBOLS * F.col("n_words"))
        | (times * F.col("word_chars") < low * F.col("n_words"))
        | (F.col("word_chars") > times * high * F.col("n_words"))
        | (F.col("n_dup_lines") > times * MAX_REPEATED_LINES * F.col("n_lines"))
    )


def host_verdicts(judged: DataFrame) -> DataFrame:
    """(host, n_docs, failure_rate, shrunk_rate, leeway) from rows with host, base_failed, soft_failed.

    The beta prior is fitted by moments: the variance of the hosts' rates less
    what sampling alone explains. Hosts that differ by no more than chance all
    get the common rate.
    """
    failed = (F.col("base_failed") | F.col("soft_failed")).cast("long")
    hosts = judged.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(failed).alias("n_failed"))
    hosts = stored(hosts.withColumn("failure_rate", F.col("n_failed") / F.col("n_docs")))
    rate = F.col("failure_rate")
    fit = hosts.agg(
        F.avg(rate).alias("mean"), F.var_pop(rate).alias("var"), F.avg(rate * (1 - rate) / F.col("n_docs")).alias("noise")
    ).first()
    mean = fit["mean"] or 0.0
    spread = (fit["var"] or 0.0) - (fit["noise"] or 0.0)
    if spread > 0:
        strength = max(mean * (1 - mean) / spread - 1, 0.0)
        shrunk = (F.col("n_failed") + F.lit(strength * mean)) / (F.col("n_docs") + F.lit(strength))
    else:
        shrunk = F.lit(mean)
    trust = F.greatest(1 - F.col("shrunk_rate") / MAX_HOST_FAILURES, F.lit(0.0))
    return hosts.select("host", "n_docs", "failure_rate", shrunk.alias("shrunk_rate")).withColumn(
        "leeway", 1 + (MOST_LEEWAY - 1) * trust
    )


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", host: str = "source", text: str = "text") -> DataFrame:
    """Counts, rule failures, the host's rate and ``kept`` for every document row.

    Rejected are documents that fail a base rule, and documents that exceed a soft
    limit by more than their host's leeway. NULL hosts form one host; a NULL or empty text has
    no words and fails; repeated rows are judged alike.
    """
    facts = document_facts(docs, doc_id, host, text)
    judged = stored(facts.withColumns({"base_failed": base_failure(), "soft_failed": soft_failure()}))
    found = salted_join(judged, host_verdicts(judged), "host", F.col("doc_id"))
    return found.withColumn("kept", ~F.col("base_failed") & ~soft_failure(F.col("leeway")))
