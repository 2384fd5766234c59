"""Secret scans that link the parts of a credential.

Assignments of secrets, access keys and long hex strings are always reported.
Weaker parts (a user or key name, an endpoint, a long random-looking string)
are reported only when a complementary part lies within the same scope. Only
Spark's own functions run over the texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcweave.llm.batches import read_table

SCOPE = 200  # code points between a part and its complement, at most


@dataclass(frozen=True)
class PartKind:
    """A kind of credential part: its pattern, role, and whether it stands alone.

    With ``value_size``, the pattern's second group must have that many
    characters; a shorter match is dropped but still uses up its text.
    """

    name: str
    pattern: str
    role: str
    strong: bool
    value_size: int = 0


KINDS = (
    PartKind("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                       r"""([A-Za-z0-9+/_.=-]+))""", "secret", True, 6),
    PartKind("access", r"AKIA[A-Z0-9]{16,}", "identifier", True),
    PartKind("hex", r"[0-9a-f]{24,}", "secret", True),
    PartKind("user", r"""(?i:(?:user(?:name|_?id)?|login|client_?id|key_?id)["']?\x20*[:=]\x20*["']?"""
                     r"""[A-Za-z0-9@._-]{3,})""", "identifier", False),
    PartKind("endpoint", r"""(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+""",
             "endpoint", False),
    PartKind("random", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{32,}",
             "secret", False),
)


def _spans(text: Column, kind: PartKind) -> Column:
    """(start, end) of the kind's leftmost non-overlapping matches, in code points.

    The text is cut behind each match, so the lengths of the pieces add up to
    the positions.
    """
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).*?(?:{kind.pattern}|\\z)"), F.lit(0))
    sized = F.transform(pieces, lambda piece: F.struct(
        F.length(piece).alias("size"),
        F.length(F.regexp_extract(piece, kind.pattern, 0)).alias("match"),
        (F.length(F.regexp_extract(piece, kind.pattern, 2)) if kind.value_size else F.lit(0)).alias("value")))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + piece["size"]
        found = F.array(F.struct((end - piece["match"]).alias("start"), end.alias("end")))
        holds = (piece["match"] > 0) & (piece["value"] >= kind.value_size)
        return F.struct(end.alias("at"),
                        F.when(holds, F.concat(state["spans"], found)).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(sized, F.struct(F.lit(0).alias("at"), none.alias("spans")), step,
                        lambda state: state["spans"])
    return F.when(text.rlike(kind.pattern), spans).otherwise(none)


def credential_parts(text: Column) -> Column:
    """All parts of a text as an array of (start, kind position, end)."""
    def named(position: int) -> Column:
        return F.transform(_spans(text, KINDS[position]), lambda s: F.struct(
            s["start"].alias("start"), F.lit(position).alias("kind"), s["end"].alias("end")))

    return F.concat(*map(named, range(len(KINDS))))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Spans of secrets in every whole text, weak parts only where they are linked.

    Returns ``doc_id, found``, one row per input row, with ``found`` an array
    of (start, kind position in KINDS, end) in that order. A part's interval,
    widened by ``scope``, is joined with the parts of the same text that it
    touches; a weak part stays if one of them has another role. A null or empty
    text has an empty array. Repeated rows are scanned on their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = (docs.select(F.col("doc_id"), F.monotonically_increasing_id().alias("row"), text.alias("text"))
             .select("doc_id", "row", F.explode_outer(credential_parts(F.col("text"))).alias("part")))
    roles = sorted({kind.role for kind in KINDS})
    kind = F.col("part.kind")
    of_role = {role: kind.isin([i for i, k in enumerate(KINDS) if k.role == role]) for role in roles}
    # Each part stands at its start and at its end. From a start one looks back at the last end
    # before it, from an end ahead to the next start; both frames only grow from row to row.
    ends = parts.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("is_end")).withColumn(
        "at", F.when(F.col("is_end"), F.col("part.end")).otherwise(F.col("part.start")))
    whole = Window.partitionBy("row")
    back = whole.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = whole.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    near = ends.select("*", *[
        F.coalesce(F.when(F.col("is_end"), F.min(F.when(~F.col("is_end") & of_role[role], F.col("at"))).over(ahead) - F.col("at"))
                   .otherwise(F.col("at") - F.max(F.when(F.col("is_end") & of_role[role], F.col("at"))).over(back)) <= scope,
                   F.lit(False)).alias(f"near_{role}") for role in roles])
    linked = reduce(lambda a, b: a | b, (of_role[role] & F.col(f"near_{other}") for role in roles for other in roles if role != other))
    strong = kind.isin([i for i, k in enumerate(KINDS) if k.strong])
    return (near.select("doc_id", "row", F.when(strong | linked, F.col("part")).alias("part"))
            .groupBy("row").agg(F.first("doc_id").alias("doc_id"),
                                F.array_sort(F.collect_set("part")).alias("found"))
            .select("doc_id", "found"))


def _span_text(found: Column) -> Column:
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    return F.concat_ws(",", F.transform(found, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of the strong kinds and all spans as text."""
    found = F.col("found")
    strong = [i for i, kind in enumerate(KINDS) if kind.strong]

    def count(position: int) -> Column:
        spans = F.filter(found, lambda s: s["kind"] == position)
        return F.size(spans).cast("long").alias(f"n_{KINDS[position].name}")

    base = F.filter(found, lambda s: s["kind"].isin(strong))
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", *map(count, strong), F.sha2(_span_text(base), 256).alias("base_sha256"), _span_text(found).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with each secret's span replaced by ``mark``; all rows and columns stay.

    Overlapping spans are replaced together. Endpoints and user names stay:
    they are no secrets by themselves. Rows without a doc_id stay unchanged.
    """
    secret = [i for i, kind in enumerate(KINDS) if kind.role == "secret" or kind.name == "access"]
    spans = F.filter("found", lambda s: s["kind"].isin(secret))
    hits = (find_secrets(docs).select(F.col("doc_id").alias("id"), spans.alias("spans"))
            .where(F.size("spans") > 0).groupBy("id").agg(F.first("spans").alias("spans")))
    # Packed, so that no column of the documents can clash with those of the spans.
    packed = docs.select(F.struct("*").alias("doc"))
    text = F.col("doc.text")

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        grown = F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), grown.alias("out"))

    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return (packed.join(hits, F.col("doc.doc_id") == F.col("id"), "left")
            .select(*[F.when(F.col("spans").isNull(), text).otherwise(clean).alias("text")
                      if name == "text" else F.col("doc")[name].alias(name) for name in docs.columns]))
