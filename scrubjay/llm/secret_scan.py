"""Secret scans over versioned texts, kept in a ledger of scanned contents.

Every text is addressed by its SHA-256, so a text that many paths or versions
share is scanned once. The ledger remembers which rule versions each content
has been scanned with; a later run scans only contents it has not seen, and
only with rules that are new or changed. Each scan is a part of the ledger of its own,
which counts once it is complete, so a stopped scan leaves nothing behind that later
ones see. Findings are joined back to every row that holds the content. All steps
are SQL functions and joins.

Defined results: a NULL text counts as empty; repeated rows each get their
findings; an empty table gives an empty result; input columns are returned
inside ``row``, so their names cannot clash.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.sources.storage import committed_versions, write_table

SPANS_TYPE = "array<struct<start:bigint,priority:int,kind:string,end:bigint>>"
#: Matches folded at a time, so that a text with very many matches stays linear.
FOLD = 64


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates from left to right without overlap; those whose
    ``group`` has under ``min_length`` characters are dropped. Texts without
    ``literal`` are not searched. A changed rule needs a new ``version``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    literal: str = ""
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", group=2, min_length=6),
    # from the first character of a run on, as a shorter rest of a run cannot match either
    Rule("access", r"AKIA[A-Z0-9]{16,}", literal="AKIA"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: A private key: its BEGIN line and all up to its END line. Without an END line, header
#: lines, full lines of base64 and a shorter last one.
_BREAK = r"""(?:[\s>"',-]|\\[nr])"""
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----))*+-{5,}END [A-Z ]{0,40}PRIVATE KEY-----"
    rf"|(?:{_BREAK}*+[A-Za-z][A-Za-z-]*+:\x20[^\r\n\\]*+)*+(?:{_BREAK}*+[A-Za-z0-9+/=]{{40,}}+)*+"
    rf"(?:{_BREAK}++[A-Za-z0-9+/=]++(?=[\x20\t\r\x22',]*+(?:[\n\\]|\Z)))?+)")
#: Formats with a fixed mark of their own, beside the three general ones.
MARKED_RULES = (
    Rule("private_key", PRIVATE_KEY, literal="PRIVATE KEY-----", version=2),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}", literal="gh"),
)
RULES = BASE_RULES + MARKED_RULES


def _spans(text: Column, rule: Rule, priority: int) -> Column:
    """Start and end (exclusive) of each match, in characters: the lengths of the
    pieces between matches and of the matches themselves, added up."""
    pattern = F.lit(rule.pattern)
    size = lambda s: F.length(s).cast("bigint")
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), size).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), size).alias("match"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), size).alias("value"))
    none = F.array().cast(SPANS_TYPE)

    def step(acc: Column, m: Column) -> Column:
        start = acc["at"] + m["gap"]
        end = start + F.coalesce(m["match"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(priority).alias("priority"),
                        F.lit(rule.kind).alias("kind"), end.alias("end"))
        # the piece after the last match has no match of its own
        found = F.when(m["value"] >= rule.min_length, F.array(span)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(acc["spans"], found).alias("spans"))

    def placed(matches: Column) -> Column:
        def fold(acc: Column, first: Column) -> Column:
            part = F.aggregate(F.slice(matches, first, FOLD),
                               F.struct(acc["at"].alias("at"), none.alias("spans")), step)
            return F.struct(part["at"].alias("at"),
                            F.concat(acc["spans"], F.array(part["spans"])).alias("spans"))

        return F.flatten(F.aggregate(
            F.sequence(F.lit(1), F.size(matches), F.lit(FOLD)),
            F.struct(F.lit(0).cast("bigint").alias("at"),
                     F.array().cast(f"array<{SPANS_TYPE}>").alias("spans")), fold)["spans"])

    # as the argument of a function, the matches are looked for once, not once per fold
    folded = F.transform(F.array(found), placed)[0]
    searched = text.rlike(rule.pattern)
    if rule.literal:
        searched = text.contains(rule.literal) & searched
    return F.when(searched, folded).otherwise(none)


def _address(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def scan_unseen(versions: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES,
                text: str = "text") -> None:
    """Scan what the ledger lacks and append it there: per content, the rules it was
    scanned with (``scanned``) and the spans found."""
    spark = versions.sparkSession
    blobs = (versions.select(_address(text).alias("blob"),
                             F.coalesce(F.col(text), F.lit("")).alias("content"))
             .groupBy("blob").agg(F.first("content").alias("content")))
    keys = F.array(*[F.lit(r.key) for r in rules])
    scans = committed_versions(spark, ledger_dir)
    if scans:
        seen = (spark.read.parquet(*scans).groupBy("blob")
                .agg(F.array_distinct(F.flatten(F.collect_list("scanned"))).alias("seen")))
        blobs = (blobs.join(seen, "blob", "left")
                 .withColumn("due", F.array_except(
                     keys, F.coalesce("seen", F.array().cast("array<string>"))))
                 .filter(F.size("due") > 0))
    else:
        blobs = blobs.withColumn("due", keys)
    spans = [F.when(F.array_contains("due", r.key), _spans(F.col("content"), r, i))
             .otherwise(F.array().cast(SPANS_TYPE)) for i, r in enumerate(rules)]
    write_table(blobs.select("blob", F.col("due").alias("scanned"), F.concat(*spans).alias("spans")),
                ledger_dir)


def find_secrets(versions: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES,
                 text: str = "text", keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """``(row, spans)`` for every row of ``versions``: its columns in ``keep`` and the secrets
    in its text by start, then by the order of ``rules``. Brings the ledger up to date first."""
    scan_unseen(versions, ledger_dir, rules, text)
    current = F.array(*[F.lit(r.key) for r in rules])
    spark = versions.sparkSession
    found = (spark.read.parquet(*committed_versions(spark, ledger_dir))
             .filter((F.size("spans") > 0) & F.arrays_overlap("scanned", current))
             # of a rule's spans, only those that its present version found
             .select("blob", F.expr("filter(spans, s -> exists(scanned, k -> "
                                    f"k IN ({', '.join(repr(r.key) for r in rules)}) "
                                    "AND k LIKE concat(s.kind, '@%')))").alias("spans"))
             .groupBy("blob")
             .agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
             # scans at the same time find the same spans; array_distinct compares all pairs
             .select("blob", F.expr("filter(spans, (s, i) -> i = 0 OR s <> spans[i - 1])")
                     .alias("spans")))
    return (versions.select(F.struct(*keep).alias("row"), _address(text).alias("blob"))
            .join(found, "blob", "left")
            .select("row", F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("spans")))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mark``."""
    def step(acc: Column, s: Column) -> Column:
        gap = F.array(F.substring(text, (acc["at"] + 1).cast("int"),
                                  (s["start"] - acc["at"]).cast("int")))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= acc["at"], F.concat(acc["parts"], gap))
                        .otherwise(acc["parts"]).alias("parts"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"),
                     F.array().cast("array<string>").alias("parts"))
    done = F.aggregate(spans, start, step)
    rest = F.substring(text, (done["at"] + 1).cast("int"), F.length(text))
    return F.when(F.size(spans) > 0, F.array_join(
        F.concat(done["parts"], F.array(rest)), mark)).otherwise(text)
