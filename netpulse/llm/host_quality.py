"""Document rules whose failures also count against the host they come from.

Every document is measured by counts over its words and lines.  The share of
failing documents per host is shrunk towards the rate of all hosts with a beta
prior fitted to them, so a host with few documents isn't judged by chance.  The
host's own documents must show a high rate too: where most hosts are poor, a
good one isn't taken for one of them.  Documents of rejected hosts are rejected
with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.llm.graph import SALT, SALTS, stored
from netpulse.session import run_dir

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.5
MAX_HOST_RATE = 0.6
_SPACE = r"[\x20\x09-\x0D]"
_SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Windows are compared by their 64-bit hashes, sorted so that equal ones meet.
    """
    last = F.size(words) - 3
    at = lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])
    windows = F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(at(i).alias("h"), i.alias("i"))))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - x, F.lit(3))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated(ordered: Column) -> Column:
        twice = lambda x, k: (x["h"] == F.get(ordered, k - 1)["h"]) | (x["h"] == F.get(ordered, k + 1)["h"])
        return F.sort_array(F.transform(F.filter(ordered, twice), lambda x: x["i"]))

    return F.coalesce(_let(_let(F.sort_array(windows), repeated), covered), F.lit(0).cast("long"))


def measured(rows: DataFrame) -> DataFrame:
    """``rows`` with the measures of their column ``text`` and the verdicts ``base_failed`` and ``rule_failed``.

    A NULL text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, f"{_SPACE}+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = [
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(text, f"[^{_SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
    ]
    short = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return (
        rows.withColumn("words", words)
        .select(*rows.columns, *counts)
        .withColumn("base_failed", short | repetitive)
        .withColumn("rule_failed", F.col("base_failed") | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words")))
    )


def rejected_hosts(judged: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``host`` and ``failure_rate`` of hosts whose shrunken rate of ``rule_failed`` exceeds ``max_rate``.

    The prior's mean is the rate of all documents, its strength follows from
    how much more the hosts' rates vary than documents drawn alike would.
    The host's own rate must exceed ``max_rate`` by more than a standard error
    (Wilson's lower bound).  NULL is no host.
    """
    hosts = judged.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.count_if("rule_failed").alias("failed")
    )
    total = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count("*").alias("hosts")).first()
    n = total["n"] or 1
    mean = (total["failed"] or 0) / n
    spread = hosts.agg(F.sum(F.col("n") * F.pow(F.col("failed") / F.col("n") - mean, 2))).first()[0] or 0.0
    noise = mean * (1 - mean)
    between = (spread - noise * total["hosts"]) / n
    strength = min(max(noise / between - 1, 1.0), 1e6) if between > 0 else 1e6
    rate = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    error = F.sqrt(F.col("failed") * (F.col("n") - F.col("failed")) / F.col("n") + 0.25)
    own = (F.col("failed") + 0.5 - error) / (F.col("n") + 1)
    return hosts.where((rate > max_rate) & (own > max_rate)).select("host", rate.alias("failure_rate"))


def _with_host_verdict(judged: DataFrame, folder: str, spread: str) -> DataFrame:
    """``judged`` with the ``failure_rate`` of rejected hosts, NULL for all others.

    Each rejected host stands once for every part into which a host's
    documents are dealt, so that a host with very many is no single join key.
    """
    rejected = rejected_hosts(judged).withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = judged.withColumn(SALT, F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
    return salted.join(stored(rejected, f"{folder}/rejected"), ["host", SALT], "left").drop(SALT)


def judge_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source"
) -> DataFrame:
    """One row per document: its measures, ``base_failed`` and ``kept``.

    ``kept`` is false for documents that fail by themselves and for those of
    rejected hosts.  A document without a host is judged by itself alone.
    """
    folder = run_dir(docs.sparkSession, "host-quality")
    rows = docs.select(
        F.col(id_column).alias("id"), F.col(host_column).alias("host"), F.col(text_column).alias("text")
    )
    judged = stored(measured(rows).drop("text"), f"{folder}/judged")
    kept = ~F.col("base_failed") & F.col("failure_rate").isNull()
    verdicts = _with_host_verdict(judged, folder, "id").withColumn("kept", kept)
    return verdicts.select(F.col("id").alias(id_column), *MEASURES, "base_failed", "kept", "rule_failed")


def keep_good_documents(docs: DataFrame, text_column: str = "text", host_column: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    folder = run_dir(docs.sparkSession, "host-quality")
    rows = docs.select(F.struct("*").alias("row"), F.col(host_column).alias("host"), F.col(text_column).alias("text"))
    judged = stored(measured(rows).select("row", "host", "base_failed", "rule_failed", "word_chars"), f"{folder}/judged")
    return _with_host_verdict(judged, folder, "word_chars").where("not base_failed and failure_rate is null").select("row.*")
