"""Personal data in texts, and the words around it that would give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. A
name or nickname beside them can identify the same person after they are gone. How
far a term does so is measured over the whole corpus: how uncertain the address or
number beside it remains, in bits, once the term is known. Terms that leave less than a
threshold are marked wherever they occur, as they give the person away there just as
well. The measure does not depend on how much unrelated text the corpus holds.

All of it uses Spark's own functions: one pass over the texts, then small tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.components import materialise
from candlewick.llm.membership import flag_possible, rows_with_keys, rows_without_keys
from candlewick.session import prepare
from candlewick.sources.tables import read_table

#: Patterns in order of report. Possessive quantifiers and the checks at the start keep
#: them linear in the length of the text; what they match is what the plain forms match,
#: but for numbers with fewer digits than any card has. Most places of a text are ruled out
#: by their own character, before the costlier look at the one before.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character that a text needs for a match, where there is one.
NEEDS = {"email": "@", "phone": "+"}
CONTEXT_CHARS = 60
#: A term is revealing if no more than so many bits of an entity remain unknown beside it (0.7 bits: the entity
#: is there in three of five documents with the term). A meeting in a single document proves nothing.
BITS_LEFT, LEAST_MEETINGS = 0.74, 2
#: Pieces of a text that are worked through at a time (an even number), and characters of a block.
RUN, BLOCK_CHARS = 512, 2048
#: Characters of terms; all others part them.
_LETTERS = r"[\p{L}\p{M}\p{N}]"

_MARK, _STAND_IN = "\ue000", "\ue001"  # private-use characters; a mark in a text is read as its stand-in
_SPAN = "struct<kind:string,start:int,end:int,value:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    turned = F.reverse(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(turned, place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & _luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _matches(text: Column, pattern: Column, kind: str) -> Column:
    """Matches of a pattern, leftmost first: kind, start, end (code points, end exclusive), value.

    Matches are set between marks and the text is split there, so every second piece is
    a match and the lengths of the pieces before it give its place.
    """
    marked = F.regexp_replace(F.replace(text, F.lit(_MARK), F.lit(_STAND_IN)), pattern, F.lit(f"{_MARK}$0{_MARK}"))
    pieces = F.split(marked, _MARK, -1)

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece)
        span = F.struct(F.lit(kind).alias("kind"), state["at"].alias("start"), end.alias("end"), piece.alias("value"))
        spans = F.when(state["inside"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"), spans.alias("spans"))

    def run(pieces: Column, state: Column, number: Column) -> Column:
        own = F.slice(pieces, number * RUN + 1, F.lit(RUN))
        begin = F.struct(state["at"].alias("at"), F.lit(False).alias("inside"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
        done = F.aggregate(own, begin, step)
        return F.aggregate(F.array(done), state, lambda s, d: F.struct(d["at"].alias("at"), F.concat(s["runs"], F.array(d["spans"])).alias("runs")))

    # Adding to an array copies it, so spans are gathered in short runs first.
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{_SPAN}>>").alias("runs"))
    numbers = lambda pieces: F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / RUN).cast("int"))
    # The text is split once, outside the functions that use its pieces again and again.
    found = F.transform(F.array(pieces), lambda p: F.aggregate(numbers(p), start, lambda state, number: run(p, state, number), lambda state: state["runs"]))
    return F.flatten(found[0])


def pattern_spans(text: Column, kind: str) -> Column:
    """Valid matches of one kind of personal data, as _matches gives them."""
    spans = F.filter(_matches(text, F.lit(PATTERNS[kind]), kind), lambda s: _valid(kind, s["value"]))
    if kind not in NEEDS:
        return spans
    return F.when(F.contains(text, F.lit(NEEDS[kind])), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _words(text: Column) -> Column:
    """The different words and numbers of a text in lower case."""
    return F.array_distinct(F.split(F.lower(text), _LETTERS.replace("[", "[^", 1) + "+"))


def _terms(text: Column) -> Column:
    """Those words that can be terms: two characters or more, one of them a letter."""
    return F.filter(_words(text), lambda w: (F.length(w) > 1) & w.rlike(r"\p{L}"))


def _cut(blocks: Column, begin: Column, length: Column) -> Column:
    """A short stretch of a text that is given in blocks: reaching a place in a long string means counting up to it."""
    block = F.floor(begin / BLOCK_CHARS).cast("int")
    two = F.concat(*(F.coalesce(F.get(blocks, block + k), F.lit("")) for k in (0, 1)))
    return F.substring(two, (begin % BLOCK_CHARS).cast("int") + 1, length)


def _context(blocks: Column, span: Column) -> Column:
    """The text around a span without words that the window cuts and without other addresses."""
    begin = F.greatest(span["start"] - CONTEXT_CHARS - 1, F.lit(0))
    before, after = _cut(blocks, begin, span["start"] - begin), _cut(blocks, span["end"], F.lit(CONTEXT_CHARS + 1))
    # One more character than the window has shows whether its outermost word goes on.
    before = F.when(span["start"] > CONTEXT_CHARS, F.regexp_replace(before, f"^{_LETTERS}+", "")).otherwise(before)
    after = F.when(F.length(after) > CONTEXT_CHARS, F.regexp_replace(after, f"{_LETTERS}++$", "")).otherwise(after)
    return F.regexp_replace(F.concat(before, F.lit(" "), after), r"[A-Za-z0-9._%+-]*+@[A-Za-z0-9.-]*+", " ")


def revealing_terms(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Terms that give an entity away: term. texts has id and text, found id, digest (of the text) and near (entity, context).

    Counted are documents, exact copies once: those with the term, and those with the entity close to it.
    """
    first = found.groupBy("digest").agg(F.min("id").alias("first"))
    copies = materialise(found.select("id", "digest").join(first, "digest").where("id <> first").select("id").distinct())
    near = rows_without_keys(found.select("id", "near"), copies, "id").select("id", F.explode("near").alias("near")).select("id", "near.*")
    pairs = near.select("id", "entity", F.explode(_terms(F.col("context"))).alias("term")).distinct()
    pairs = materialise(pairs.groupBy("entity", "term").agg(F.count("*").alias("together")))
    pairs = pairs.where(F.col("together") >= LEAST_MEETINGS)
    # Only words that may be in pairs are counted; the join leaves out the few others among them.
    words = rows_without_keys(texts, copies, "id").select(F.explode(_words(F.col("text"))).alias("term"))
    words = flag_possible(words, pairs.select("term"), {"term": F.col("term")}, "possible").where("possible")
    by_term = words.groupBy("term").agg(F.count("*").alias("with_term"))
    rated = pairs.join(by_term, "term")
    return rated.where(-F.log2(F.col("together") / F.col("with_term")) <= BITS_LEFT).select("term").distinct()


def mark_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Every occurrence of the terms in texts (id, text): id and terms, for the texts that have any."""
    words = texts.select("id", F.explode(_words(F.col("text"))).alias("term"))
    own = rows_with_keys(words, terms, "term").groupBy("id").agg(F.collect_set("term").alias("own"))
    pattern = F.concat(F.lit(f"(?iu)(?<!{_LETTERS})(?:"), F.array_join("own", "|"), F.lit(f")(?!{_LETTERS})"))
    spans = rows_with_keys(texts, materialise(own), "id").select("id", _matches(F.col("text"), pattern, "term").alias("spans"))
    lower = F.transform("spans", lambda s: s.withField("value", F.lower(s["value"])))
    return spans.groupBy("id").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list(lower)))).alias("terms"))


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data and of revealing terms in every document.

    Returns id_col, spans (kind, start, end, value in order of kind and start) and terms
    (the same for revealing terms, kind term). Null texts are empty; rows without an id
    are left out; rows that share an id share their terms. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    found = texts.select("id", text.alias("text"), F.concat(*(pattern_spans(text, kind) for kind in PATTERNS)).alias("spans"))
    found = found.withColumn("blocks", F.when(F.size("spans") > 0, F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), 0)))
    near = F.transform("spans", lambda s: F.struct(s["value"].alias("entity"), _context(F.col("blocks"), s).alias("context")))
    found = materialise(found.select("id", "spans", F.xxhash64("text").alias("digest"), near.alias("near")))
    marked = mark_terms(texts, materialise(revealing_terms(texts, found)))
    out = found.select("id", "spans").join(marked, "id", "left")
    return out.select(F.col("id").alias(id_col), "spans", F.coalesce("terms", F.array().cast(f"array<{_SPAN}>")).alias("terms"))


def remove_private_data(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents (doc_id, text, ...) with every span of found replaced by its kind in brackets."""
    spans = found.where("size(spans) + size(terms) > 0").groupBy("doc_id").agg(F.first(F.concat("spans", "terms")).alias("_spans"))
    spans = materialise(spans.withColumn("_spans", F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))))

    def step(state: Column, span: Column) -> Column:
        between = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        told = F.struct(span["end"].alias("at"), F.concat(state["out"], between, F.lit("["), span["kind"], F.lit("]")).alias("out"))
        inside = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out"))
        return F.when(span["start"] >= state["at"], told).otherwise(inside)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("_spans", start, step, lambda state: F.concat(state["out"], F.substring("text", state["at"] + 1, F.length("text"))))
    changed = rows_with_keys(docs, spans, "doc_id").withColumn("text", clean).select(*docs.columns)
    return rows_without_keys(docs, spans, "doc_id").unionByName(changed)


def private_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the spans, and all spans with revealing terms."""
    found = find_private_data(read_table(prepare(spark), base_dir, "documents"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, PATTERNS), F.sha2(written(F.col("spans")), 256).alias("base_sha256"), written(F.concat("spans", "terms")).alias("spans")
    )
