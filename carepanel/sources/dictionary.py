"""The ordered item dictionaries (state and action lists) that every job uses.

The rules that hold over all rows are checked by Spark. Only the state and the action list, which
people keep by hand, are read by the driver; other lists may have any number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepanel.config import Preset, SEPSIS_PRESET

# Quotes are doubled inside quoted texts; line breaks are part of a text.
_FILE = {"header": True, "multiLine": True, "quoteAll": True, "quote": '"', "escape": '"',
         "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "emptyValue": ""}

DICTIONARY_SCHEMA = T.StructType([
    T.StructField("list_name", T.StringType(), False),
    T.StructField("ordinal", T.IntegerType(), False),
    T.StructField("itemid", T.LongType(), False),
    T.StructField("abbr", T.StringType(), False),
])


class InvalidDictionary(ValueError):
    """The item dictionary breaks one of the rules every job relies on."""


@dataclass(frozen=True)
class Item:
    list_name: str
    ordinal: int
    itemid: int
    abbr: str


@dataclass(frozen=True)
class Dictionary:
    """Validated dictionary rows, in list and ordinal order."""

    items: tuple[Item, ...]

    def of(self, list_name: str) -> tuple[Item, ...]:
        return tuple(i for i in self.items if i.list_name == list_name)

    @property
    def state(self) -> tuple[Item, ...]:
        return self.of("state")

    @property
    def action(self) -> tuple[Item, ...]:
        return self.of("action")

    def fluids(self, preset: Preset = SEPSIS_PRESET) -> tuple[Item, ...]:
        """Action items whose abbreviation contains a fluid name as a literal substring."""
        return tuple(i for i in self.action if any(f in i.abbr for f in preset.fluids))

    def drugs(self, preset: Preset = SEPSIS_PRESET) -> tuple[Item, ...]:
        """Action items that are not fluids: the vasoactive drugs."""
        return tuple(i for i in self.action if not any(f in i.abbr for f in preset.fluids))

    def ids(self, items) -> list[int]:
        return [i.itemid for i in items]

    def frame(self, spark: SparkSession, items=None) -> DataFrame:
        """The given items (default: all) as a small DataFrame."""
        rows = [(i.list_name, i.ordinal, i.itemid, i.abbr) for i in (items or self.items)]
        return spark.createDataFrame(rows, DICTIONARY_SCHEMA)


def validate_dictionary(items: list[Item], preset: Preset = SEPSIS_PRESET) -> Dictionary:
    """Check the rules and return the dictionary in list and ordinal order."""
    problems = []
    ids = [i.itemid for i in items]
    abbrs = [i.abbr for i in items]
    if len(set(ids)) != len(ids):
        problems.append("item ids repeat")
    if len(set(abbrs)) != len(abbrs):
        problems.append("abbreviations repeat")
    for name in sorted({i.list_name for i in items}):
        ords = sorted(i.ordinal for i in items if i.list_name == name)
        if ords != list(range(1, len(ords) + 1)):
            problems.append(f"ordinals of list {name!r} are not 1..n")
    state = [i for i in items if i.list_name == "state"]
    action = [i for i in items if i.list_name == "action"]
    if len(state) != preset.state_items:
        problems.append(f"state list has {len(state)} items, not {preset.state_items}")
    state_abbrs = {i.abbr for i in state}
    for a in (preset.fahrenheit, preset.celsius, preset.unit_merge_trigger):
        if a not in state_abbrs:
            problems.append(f"state list lacks {a!r}")
    action_abbrs = {i.abbr for i in action}
    for a in preset.fluids:
        if a not in action_abbrs:
            problems.append(f"action list lacks {a!r}")
    if problems:
        raise InvalidDictionary("; ".join(problems))
    return Dictionary(tuple(sorted(items, key=lambda i: (i.list_name != "state", i.list_name,
                                                          i.ordinal))))


def load_dictionary(labels: DataFrame, preset: Preset = SEPSIS_PRESET) -> Dictionary:
    """Read and validate the item dictionary table (columns itemid, list_name, ordinal, abbr)."""
    rows = labels.select("list_name", "ordinal", "itemid", "abbr")
    facts = rows.agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("itemid").alias("ids"),
        F.countDistinct("abbr").alias("abbrs"),
        F.count_if(F.greatest(*[F.col(c).isNull() for c in rows.columns])).alias("missing")).first()
    if facts["missing"]:
        raise InvalidDictionary("dictionary has missing values")
    if facts["ids"] < facts["rows"]:
        raise InvalidDictionary("item ids repeat")
    if facts["abbrs"] < facts["rows"]:
        raise InvalidDictionary("abbreviations repeat")
    gaps = rows.groupBy("list_name").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("ordinal").alias("ordinals"),
        F.min("ordinal").alias("low"), F.max("ordinal").alias("high"))
    gap = gaps.where("ordinals < n OR low <> 1 OR high <> n").first()
    if gap:
        raise InvalidDictionary(f"ordinals of list {gap['list_name']!r} are not 1..n")
    used = rows.where(F.col("list_name").isin("state", "action")).collect()
    return validate_dictionary(
        [Item(r.list_name, int(r.ordinal), int(r.itemid), r.abbr) for r in used], preset)


def write_dictionary_files(labels: DataFrame, root: str) -> None:
    """Write each list to its own folder under ``root`` as comma-separated lines Item,Abbr after
    a header line, in order of ordinal, then item id.

    Lines are sorted over all tasks, so a list has one file unless it is too long for one task;
    the names of its files then follow the order of its lines.
    """
    (labels.orderBy("list_name", "ordinal", "itemid")
     .select("list_name", F.col("itemid").alias("Item"), F.col("abbr").alias("Abbr"))
     .write.mode("overwrite").partitionBy("list_name").options(**_FILE).csv(root))


def read_dictionary_files(spark: SparkSession, root: str) -> DataFrame:
    """Read two-column dictionary files back: list_name, ordinal, itemid, abbr.

    The list is named by its folder. The ordinal is the place of the line in its list, whose files
    follow each other by name; the first line of each is a header whatever it says. Texts come
    back exactly, with quotes and line breaks. Lines are numbered where they are read: only the
    number of lines of each file is added up over its list.
    """
    lines = (spark.read.schema("Item string, Abbr string, list_name string").options(**_FILE)
             .option("enforceSchema", True).csv(root)
             .withColumns({"file": F.col("_metadata.file_path"),
                           "place": F.monotonically_increasing_id()}))
    # A file with line breaks in its texts is read by one task, so its places have no gaps.
    files = lines.groupBy("list_name", "file").agg(F.min("place").alias("first"),
                                                   F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("list_name").orderBy("file")) - F.col("n")
    files = files.select("file", (earlier - F.col("first") + 1).alias("shift"))
    return lines.join(files, "file").select(
        "list_name", (F.col("place") + F.col("shift")).cast("int").alias("ordinal"),
        F.col("Item").cast("long").alias("itemid"), F.coalesce("Abbr", F.lit("")).alias("abbr"))


def dictionary_frame(spark: SparkSession, dictionary: Dictionary) -> DataFrame:
    """The whole validated dictionary, with columns list_name, ordinal, itemid, abbr."""
    return dictionary.frame(spark).orderBy(F.col("list_name").desc(), "ordinal")
