"""Fill-in-the-middle training texts: a document's middle moved behind its beginning and end.

A text is counted in units, single characters unless told otherwise. Two places drawn
from a hash of the id and a seed cut it into prefix, middle and suffix. One regular
expression per row, whose possessive groups take exactly so many units each, captures
the three parts in a single match, and the replacement writes them in their new order.
All of it uses Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import prepare
from candlewick.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of texts that are transformed, and percent of those that begin with the suffix.
RATE, SUFFIX_FIRST = 90, 20
#: One character (code point).
CHARACTER = "."
#: One word with the white space around it that no earlier word took.
WORD = r"(?>\s*\S+\s*)"
#: Units are counted in runs of this many first, so that a long text is not split into as many strings as it has units.
RUN = 4096
_PARTS = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}


def count_units(text: Column, unit: str = CHARACTER) -> Column:
    """How many units a text has, matched from left to right. unit is a pattern of one atom, which must not backtrack."""
    run = f"(?:{unit}){{{RUN}}}+"
    rest = F.regexp_replace(text, rf"(?s)\A(?:{run})*+", "")
    return (F.regexp_count(text, F.lit(f"(?s){run}")) * RUN + F.regexp_count(rest, F.lit(f"(?s){unit}"))).cast("long")


def _draws(key: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers from a hash of the seed and a row's key; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(
    docs: DataFrame, seed: int = 1, rate: int = RATE, suffix_first: int = SUFFIX_FIRST, unit: str = CHARACTER, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rewrite documents for fill-in-the-middle training.

    Returns one row per input row: id_col, n (units of the text), form, first and second
    (units before the middle and before the suffix; null if plain), text (the original)
    and output. form is plain for empty and null texts, for texts that hold one of the
    three markers, and for the share that rate leaves as it is; else psm (prefix, suffix,
    middle) or spm (suffix first). Rows that share an id are cut alike, also where it is
    null. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *(h.alias(f"draw{k}") for k, h in enumerate(_draws(F.col(id_col), seed))))
    rows = rows.withColumn("n", count_units(F.col("text"), unit))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("n") == 0) | marked | (F.col("draw2") % 100 >= rate)
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first, "spm").otherwise("psm")
    places = [F.col(f"draw{k}") % (F.col("n") + 1) for k in (0, 1)]
    rows = rows.select(id_col, "text", "n", form.alias("form"), F.when(~plain, F.least(*places)).alias("first"), F.when(~plain, F.greatest(*places)).alias("second"))
    # Every group takes its units without giving any back, so the pattern matches once or not at all.
    parts = [F.concat(F.lit(f"({unit}{{"), size.cast("string"), F.lit("}+)")) for size in (F.col("first"), F.col("second") - F.col("first"))]
    pattern = F.concat(F.lit(r"(?s)\A"), *parts, F.lit(r"(.*+)\z"))
    written = F.when(F.col("form") == "plain", F.col("text"))
    for name, order in _PARTS.items():
        written = written.when(F.col("form") == name, F.regexp_replace("text", pattern, F.lit(order)))
    return rows.withColumn("output", written)


def restore_text(output: Column, form: Column) -> Column:
    """The original text, from what fill_in_middle wrote and the form it chose."""
    psm = F.regexp_replace(output, rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*+)\z", "$1$3$2")
    spm = F.regexp_replace(output, rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*+)\z", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def infilling_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: form, sizes of its parts, and digests of the written and of the restored text."""
    rows = fill_in_middle(read_table(prepare(spark), base_dir, "documents"))
    return rows.select(
        "doc_id",
        "n",
        "form",
        F.col("first").alias("prefix_chars"),
        (F.col("second") - F.col("first")).alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
