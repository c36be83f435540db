"""Secrets in texts, with weak ones reported only next to the parts that complete them.

Three rules find secrets that show by themselves: assigned values, access key ids and
long hexadecimal strings. A long mixed string alone is weak evidence. It is reported as
``linked`` if an access key id lies within its scope, or both a named account and the
address of a service do; the user part of an address is an account and may hold the weak
string. This interval join is a sweep over a document's parts in order
of position: each weak string sees the nearest part of each kind on either side, so no
pairs are formed. Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCOPE_CHARS = 300
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Runs shorter than the least length cannot match anywhere inside, so they are never tried.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
# The part "user:password" or "token" before the @ of an address; a port is not a password.
# Bounded, so that a long text without an @ is not read again from every address.
USER_PART = r"""(?:[^\s"'<>/@:]{0,2000}+:(?!\d{1,5}/)[^\s"'<>@]{1,2000}+|[^\s"'<>/@:]{1,2000}+)(?=@)"""
USER_END = r"""(?<![\s"'<>@])@(?<=://[^\s"'<>/@:]{0,2000}(?::(?!\d{1,5}/)[^\s"'<>@]{1,2000})?@)"""
WEAK = r"(?:(?<=://)|(?<![A-Za-z0-9+/_-])(?<!:(?=//)))(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{16,}+"
ACCOUNT = r"""(?i:client_?id|user(?:name)?|login|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""" + rf"""|(?<=://)(?={USER_PART})[^\s"'<>/@:]+(?=:)|{USER_END}"""
ENDPOINT = rf"""(?i:https?|ftp|s3|jdbc:[a-z]{{2,12}}|postgres|mysql|mongodb|redis|amqp)://(?:(?={USER_PART})|[^\s"'<>]{{4,}})|{USER_END}[^\s"'<>]+"""
KINDS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "linked": WEAK, "account": ACCOUNT, "endpoint": ENDPOINT}
RULES = ("assign", "access", "hex")
REPORTED = (*RULES, "linked")


def _matches(kind: int, text: Column, pattern: str) -> Column:
    """The matches of one pattern and the texts between them, as lengths."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    strong = F.transform(hits, lambda h: F.length(F.regexp_extract(h, pattern, 2)) >= 6) if pattern == ASSIGN else F.transform(hits, lambda h: F.lit(True))
    gaps = F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits)), F.length)
    return F.struct(F.lit(kind).alias("kind"), F.arrays_zip(gaps.alias("gap"), F.transform(hits, F.length).alias("size"), strong.alias("strong")).alias("found"))


def parts(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text_hash, kind, start, end) of all matches of all patterns."""
    text = F.col("text")
    kinds = F.array(*(_matches(k, text, p) for k, p in enumerate(KINDS.values())))
    matching = docs.filter(text.rlike("|".join(KINDS.values())))
    each = matching.select("doc_id", "text_hash", F.explode(kinds).alias("m")).select("doc_id", "text_hash", "m.kind", F.posexplode("m.found").alias("i", "f"))
    each = each.select("doc_id", "text_hash", "kind", "i", "f.*").dropDuplicates(["doc_id", "text_hash", "kind", "i"])
    order = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.col("size")).over(order)
    return each.withColumn("end", end).filter("strong").select("doc_id", "text_hash", "kind", (F.col("end") - F.col("size")).alias("start"), "end")


def linked(found: DataFrame) -> DataFrame:
    """``found`` without accounts, endpoints and the weak strings that nothing completes."""
    names = list(KINDS)
    own = Window.partitionBy("doc_id", "text_hash")
    before = own.orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = own.orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)

    def near(kind: str) -> Column:
        last = F.max(F.when(F.col("kind") == names.index(kind), F.col("end"))).over(before)
        following = F.min(F.when(F.col("kind") == names.index(kind), F.col("start"))).over(after)
        return F.coalesce(F.col("start") - last <= SCOPE_CHARS, F.lit(False)) | F.coalesce(following - F.col("end") <= SCOPE_CHARS, F.lit(False))

    # A string that touches what a rule or another part has found is not a find of its own.
    other = F.col("kind") != names.index("linked")
    touched = F.coalesce(F.max(F.when(other, F.col("end"))).over(before) > F.col("start"), F.lit(False))
    touched |= F.coalesce(F.min(F.when(other, F.col("start"))).over(after) < F.col("end"), F.lit(False))
    complete = ~touched & (near("access") | (near("account") & near("endpoint")))
    marked = found.withColumn("complete", complete)
    return marked.filter((F.col("kind") < len(RULES)) | ((F.col("kind") == names.index("linked")) & F.col("complete")))


def find_credentials(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, the rules' matches by kind, and spans.

    ``rule_spans`` lists the rules' matches and ``spans`` also the linked strings, each as
    kind:start:end in code points, end exclusive, by start and then kind. A null or empty
    text has none; repeated rows are treated alike; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    found = linked(parts(texts)).groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("all"))
    found = found.select(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"), "all")
    keys = texts.select("doc_id", "text_hash")
    rows = keys.join(found, keys["doc_id"].eqNullSafe(found["of_doc"]) & (keys["text_hash"] == found["of_text"]), "left")
    spans = F.coalesce("all", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>"))
    rules = F.filter(spans, lambda s: s["kind"] < len(RULES))
    names = F.array(*map(F.lit, REPORTED))

    def written(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(RULES)]
    return rows.select("doc_id", *counts, written(rules).alias("rule_spans"), written(spans).alias("spans"))
