"""Finding personal data, and terms that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. A term that
nearly always shares a document with one such entity reveals it even where that is masked. The
corpus tells how strongly: the information that a term gives about an entity is compared
with the information of the entity itself, and terms above a threshold are masked as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.llm.frames import documents, with_value, without
from airpulse.session import checkpoint_root

# A match starts where the last one ended or where the run of its characters starts; this
# and possessive repeats keep the search linear in long runs, and change no match.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_VALID = r"^(?:(?:^|\.)0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){4}$"
TERM = r"[\p{L}\p{N}]++"
# Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "term")

# Characters on each side of an entity that tell its surroundings apart from others.
REACH = 40
# Different surroundings of an entity whose documents must have the term.
MIN_CONTEXTS = 3
# Matches gathered at a time; growing one list by all matches of a text would copy it each time.
MATCHES_TOGETHER = 256
# Share of an entity's information that a term may disclose.
MAX_DISCLOSURE = 0.9


def spans_of(text: Column, pattern: str | Column) -> Column:
    """Start, end and value of each match, in characters from 0, leftmost first."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    nothing = F.array().cast("array<struct<start:int,end:int,value:string>>")
    from_place = lambda at, found: F.struct(at.alias("at"), found.alias("found"))
    # The text is gap, value, gap, ..., value, gap; their lengths add up to the places.
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.when(part["value"].isNull(), done).otherwise(from_place(end, F.concat(done["found"], F.array(span))))

    def add_block(done: Column, block: Column) -> Column:
        return with_value(F.aggregate(block, from_place(done["at"], nothing), add),
                          lambda more: from_place(more["at"], F.concat(done["found"], F.array(more["found"]))))

    def all_spans(parts: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(MATCHES_TOGETHER)),
                             lambda first: F.slice(parts, first, MATCHES_TOGETHER))
        start = from_place(F.lit(0), F.array().cast("array<array<struct<start:int,end:int,value:string>>>"))
        return F.flatten(F.aggregate(blocks, start, add_block)["found"])

    return F.when(F.rlike(text, pattern), with_value(parts, all_spans)).otherwise(nothing)


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check: every second from the right counts double."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, 2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def entity_spans(text: Column) -> Column:
    """Spans of the four patterns that pass their checks, by start and then kind."""
    digits = lambda x: F.regexp_replace(x["value"], "[^0-9]", "")
    checks = {
        "email": (EMAIL, lambda x: F.lit(True)),
        "ip": (IP, lambda x: x["value"].rlike(IP_VALID)),
        "card": (CARD, lambda x: F.when(F.length(digits(x)).between(12, 19), _luhn(digits(x))).otherwise(False)),
        "phone": (PHONE, lambda x: F.length(digits(x)).between(9, 15)),
    }
    return F.array_sort(F.concat(*[_of_kind(F.filter(spans_of(text, pattern), check), kind)
                                   for kind, (pattern, check) in checks.items()]))


def _of_kind(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda x: F.struct(
        x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), x["end"].alias("end"),
        x["value"].alias("value")))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def _outside(text: Column, spans: Column) -> Column:
    """The text with a space for each span."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    piece = lambda at, upto: F.substring(text, at + 1, F.greatest(upto - at, F.lit(0)))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        F.greatest(a["at"], s["end"]).alias("at"),
        F.concat(a["done"], piece(a["at"], s["start"]), F.lit(" ")).alias("done")),
        lambda a: F.concat(a["done"], piece(a["at"], F.length(text))))


def revealing_terms(held: DataFrame, found: DataFrame, texts: DataFrame, min_contexts: int) -> DataFrame:
    """``(entity, terms)``: the terms that disclose the entity beyond the threshold.

    ``held`` has a row ``(id, entity, context)`` per document and entity in it, ``found`` one
    ``(id, text, spans)`` per document with entities, ``texts`` all documents. With p(e)
    the share of documents that hold entity e, and p(e|t) that share among the documents
    with term t, t discloses log p(e|t) - log p(e) of the -log p(e) that e is worth.
    Copies of the same surroundings count once towards the evidence.
    """
    # An entity with too few surroundings has no term with enough of them.
    per_entity = (held.groupBy("entity", "context").agg(F.count("*").alias("n"))
                  .groupBy("entity").agg(F.sum("n").alias("holding"), F.count("*").alias("contexts"))
                  .where(F.col("contexts") >= min_contexts).select("entity", "holding"))
    known = held.join(per_entity, "entity").groupBy("id").agg(F.collect_list(F.struct("entity", "context")).alias("held"))
    # Partial counts keep an entity of very many documents from landing in one task.
    pairs = (found.dropDuplicates(["id"]).join(known, "id")
             .select("held", F.explode(_terms(_outside(F.col("text"), F.col("spans")))).alias("term"))
             .select("term", F.inline("held"))
             .groupBy("entity", "term", "context").agg(F.count("*").alias("n"))
             .groupBy("entity", "term").agg(F.sum("n").alias("together"), F.count("*").alias("contexts"))
             .where(F.col("contexts") >= min_contexts))
    counts = (texts.select(F.explode(_terms(F.col("text"))).alias("term"))
              .groupBy("term").agg(F.count("*").alias("places")))
    total = texts.agg(F.count("*").alias("all"))
    p_entity, p_given = F.col("holding") / F.col("all"), F.least(F.lit(1.0), F.col("together") / F.col("places"))
    return (pairs.join(counts, "term").join(per_entity, "entity").crossJoin(F.broadcast(total))
            .where((p_entity < 1) & (F.log(p_given) - F.log(p_entity) >= -MAX_DISCLOSURE * F.log(p_entity)))
            .groupBy("entity").agg(F.collect_list("term").alias("terms")))


def find_personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                       min_contexts: int = MIN_CONTEXTS) -> DataFrame:
    """``docs`` plus ``entities`` and ``spans``: arrays of (start, kind, end, value).

    ``entities`` holds what the patterns find, ``spans`` also every place of the terms that
    reveal one of them. A term counts as evidence once it stands with the entity in
    ``min_contexts`` different surroundings; with fewer, the terms around it stay. Positions
    count characters from 0, the end exclusive; ``kind`` is an index into ``KINDS``. Null
    texts count as empty. Rows that repeat an id get the terms of each other only if
    their texts agree. Input columns with these names are replaced.
    """
    checkpoint_root(docs.sparkSession)
    docs = without(docs, "entities", "spans")
    whole = F.coalesce(F.col(f"_row.{text}"), F.lit(""))
    key = F.struct(F.col(f"_row.{doc_id}").alias("doc_id"), F.xxhash64(whole).alias("text"))
    rows = docs.select(F.struct("*").alias("_row")).select("_row", key.alias("id"))
    texts = rows.select("id", whole.alias("text"))
    # The few documents with entities are set aside, so the patterns are matched once.
    found = texts.withColumn("spans", entity_spans(F.col("text"))).where(F.size("spans") > 0).checkpoint()
    low = F.greatest(F.lit(0), F.col("e.start") - REACH)
    held = (found.select("id", "text", F.explode("spans").alias("e"))
            .select("id", F.col("e.value").alias("entity"),
                    F.xxhash64(F.substring("text", low + 1, F.col("e.end") - low + REACH)).alias("context"))
            .groupBy("id", "entity").agg(F.min("context").alias("context")).checkpoint())
    terms = (held.join(revealing_terms(held, found, texts, min_contexts), "entity")
             .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")))
    known = found.select("id", "spans").dropDuplicates(["id"]).join(terms, "id", "left")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    outside = F.filter(spans_of(whole, pattern), lambda t: ~F.exists(
        "entities", lambda e: (e["start"] < t["end"]) & (t["start"] < e["end"])))
    marked = F.transform(_of_kind(outside, "term"), lambda t: t.withField("value", F.lower(t["value"])))
    none = F.array().cast(found.schema["spans"].dataType)
    return (rows.join(known, "id", "left").withColumn("entities", F.coalesce("spans", none))
            .select("_row.*", "entities", F.when(F.col("terms").isNull(), F.col("entities"))
                    .otherwise(F.array_sort(F.concat("entities", marked))).alias("spans")))


def mask_personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with each entity generalised to its kind, as ``[email]``, and revealing terms removed.

    Where spans overlap, the one that starts first is masked and the others end with it.
    """
    names = F.array(*map(F.lit, KINDS))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    piece = lambda at, upto: F.substring(F.col(text), at + 1, F.greatest(upto - at, F.lit(0)))
    masked = F.aggregate("spans", start, lambda a, s: F.struct(
        F.greatest(a["at"], s["end"]).alias("at"),
        F.concat(a["done"], piece(a["at"], s["start"]), F.when(
            (s["start"] >= a["at"]) & (s["kind"] < KINDS.index("term")),
            F.concat(F.lit("["), F.element_at(names, s["kind"] + 1), F.lit("]"))).otherwise("")).alias("done")),
        lambda a: F.concat(a["done"], piece(a["at"], F.length(text))))
    return (find_personal_data(docs, text, doc_id).withColumn(text, masked)
            .select(*docs.columns))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: entities by kind, a digest of their places, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("entities", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return find_personal_data(documents(spark, tables_dir, "doc_id", "text")).select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:4]],
        F.sha2(listed("entities"), 256).alias("base_sha256"), listed("spans").alias("spans"))
