"""A Merkle manifest of a table of documents, and proofs that rows still match it.

Every document is a leaf: the digest of its columns. The leaves of one language are ordered by
``doc_id``, and runs of eight neighbours are hashed together, level by level, until one subroot is
left. The subroots, ordered by language, lead to the root of the whole table in the same way. The
built levels are stored as node rows that name their parent. A recursive query climbs from each run of leaves
to the root: at every node it appends the siblings to the proof and folds them with the digests
under test. Leaves of one run share their way up, so they climb together as one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepanel.llm.staging import staged

FANOUT = 8
SENT = 20_000       # nodes of a level that are broadcast, about 12 MB; larger levels are joined
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ROOTS = -1          # number of the tree over the subroots

_CLIMB = """
WITH RECURSIVE climb AS (
  SELECT * FROM {start}
  UNION ALL
  SELECT {hint} c.tree, c.run,
         transform(c.folded, x -> sha2(concat(array_join(slice(n.children, 1, c.place), ''), x,
             array_join(slice(n.children, c.place + 2, size(n.children)), '')), 256)),
         concat(c.siblings, array_join(slice(n.children, 1, c.place), ''),
                array_join(slice(n.children, c.place + 2, size(n.children)), '')),
         coalesce(c.subroot, n.subroot), n.digest, n.up_tree, n.up_level, n.up_at, n.place
  FROM climb c JOIN {nodes} n
    ON c.up_tree = n.tree AND c.up_level = n.level AND c.up_at = n.at)
SELECT * FROM climb WHERE up_level IS NULL OR up_level > {last}
"""


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and itself; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``part`` and ``row``, the place of each row in the order of some columns, from 0.

    Tasks sort ranges of the order, and only their row counts are summed up in one place.
    """
    local = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("row", F.monotonically_increasing_id()), "manifest-order")
    local = local.withColumns({"part": F.shiftright("row", 33),
                               "row": F.col("row").bitwiseAND(F.lit((1 << 33) - 1))})
    before = local.groupBy("part").agg(F.count("*").alias("before")).withColumn(
        "before", F.sum("before").over(Window.orderBy("part")) - F.col("before"))
    return (local.join(F.broadcast(before), "part")      # a row for each task
            .withColumn("row", F.col("row") + F.col("before")).drop("before"))


def _up(level: int, levels: int, trees: int) -> dict[str, Column]:
    """The parent of a node of ``level`` and the node's place among the parent's children.

    The top of a language's tree, which has ``size`` 1, continues in the tree over the subroots, whose
    levels are numbered from ``levels + 1``.
    """
    inside = F.col("size") > 1
    crosses = (F.col("tree") != ROOTS) & F.lit(trees > 1)
    index = F.when(inside, F.col("at")).when(crosses, F.col("tree"))
    return {"up_tree": F.when(inside, F.col("tree")).when(crosses, F.lit(ROOTS).cast("long")),
            "up_level": F.when(inside, F.lit(level + 1)).when(crosses, F.lit(levels + 1)),
            "up_at": F.floor(index / FANOUT), "place": (index % FANOUT).cast("int"),
            "subroot": F.when(~inside & (F.col("tree") != ROOTS), F.col("digest"))}


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level: ``children`` of every ``FANOUT`` neighbours, and their digest."""
    of = F.sort_array(F.collect_list(F.struct("at", "digest")))
    return (nodes.where("size > 1")
            .groupBy("tree", F.ceil(F.col("size") / FANOUT).alias("size"),
                     F.floor(F.col("at") / FANOUT).alias("at"))
            .agg(of.getField("digest").alias("children"))
            .withColumn("digest", F.sha2(F.array_join("children", ""), 256)))


def _climbed(start: DataFrame, nodes: list[tuple[int, int, DataFrame]], sent: int) -> DataFrame:
    """Every run at the root, with the siblings on its way and its folded digests.

    The upper levels have few nodes, each above very many runs, so they are broadcast. The runs
    are spread over the nodes of the lower levels, which are joined by their keys.
    """
    spark = start.sparkSession
    cut = max([level for level, n, _ in nodes if n > sent], default=0)
    rows_allowed = spark.conf.get("spark.sql.cteRecursionRowLimit")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    try:
        for last, hint, part in (
                (cut, "", [n for level, _, n in nodes if level <= cut]),
                (1 << 30, "/*+ BROADCAST(n) */", [n for level, _, n in nodes if level > cut])):
            if part:
                query = _CLIMB.replace("{hint}", hint).replace("{last}", str(last))
                start = staged(spark.sql(query, start=start, nodes=reduce(
                    DataFrame.unionByName, part)), "manifest-climb")
    finally:
        spark.conf.set("spark.sql.cteRecursionRowLimit", rows_allowed)
    return start


def inclusion_proofs(docs: DataFrame, received: str = "text", sent: int = SENT) -> DataFrame:
    """The manifest of ``docs``, and whether the text in column ``received`` still matches it.

    Returns for every row ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of all
    siblings from the leaf's run up to the root), ``folded_root`` (the root that follows from the received text
    and the siblings) and ``verified``. Digests are lower-case hexadecimal. Null and empty values
    have different digests. Rows without a language are a tree of their own, which comes first, as do
    rows without an id in their tree. Rows with one id are ordered by their digests, so repeated rows
    give the same manifest in any order. Other columns do not count. An empty table has no rows
    and no root.
    """
    changed = ~F.col(received).eqNullSafe(F.col("text"))
    leaves = staged(docs.select(
        docs["lang"].cast("string"), docs["doc_id"].cast("long"),
        leaf_digest([F.col(c) for c in FIELDS]).alias("leaf"),
        F.when(changed, leaf_digest([F.col(received if c == "text" else c) for c in FIELDS]))
        .alias("other"), F.monotonically_increasing_id().alias("copy")), "manifest-leaves")
    ranked = _ranked(leaves, "lang", "doc_id", "leaf", "copy")

    langs = _ranked(ranked.groupBy("lang").agg(F.min("row").alias("first"),
                                               F.count("*").alias("size")), "first")
    langs = langs.select("lang", "first", "size", F.col("row").alias("tree"))
    # One language may hold most rows, so its number is looked up once for each task's range.
    ranges = ranked.groupBy("part", "lang").agg(F.min("row").alias("any")).alias("r").join(
        langs.alias("l"), F.expr("r.lang <=> l.lang")).select(
        "part", F.col("r.lang").alias("lang"), "first", "size", "tree")
    placed = ranked.alias("d").join(
        ranges.alias("r"), F.expr("d.part = r.part AND d.lang <=> r.lang")).select(
        "tree", "size", (F.col("row") - F.col("first")).alias("at"), "doc_id", "leaf", "other")
    members = F.sort_array(F.collect_list(F.struct("at", "doc_id", "leaf", "other")))
    runs = staged(
        placed.groupBy("tree", "size", F.floor(F.col("at") / FANOUT).alias("run"))
        .agg(members.alias("members")), "manifest-runs")

    # A lone leaf is its language's subroot as it stands.
    leaf = F.col("members.leaf")
    lone = F.col("size") == 1
    first = runs.select("tree", F.ceil(F.col("size") / FANOUT).alias("size"),
                        F.col("run").alias("at"), "members",
                        F.when(lone, leaf[0]).otherwise(F.sha2(F.array_join(leaf, ""), 256))
                        .alias("digest"), lone.alias("lone"))
    trees, size = langs.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    levels = 1
    while FANOUT ** levels < size:
        levels += 1

    built, below = [], first.drop("members", "lone")
    tops = [below.where("size = 1")]
    for level in range(2, levels + 1):
        below = staged(_parents(below), "manifest-nodes")
        built.append((level, below))
        tops.append(below.where("size = 1").drop("children"))
    below = reduce(DataFrame.unionByName, tops).select(
        F.lit(ROOTS).cast("long").alias("tree"), F.lit(trees).cast("long").alias("size"),
        F.col("tree").alias("at"), "digest")
    level = levels
    while trees > 1:
        level, trees = level + 1, -(-trees // FANOUT)
        below = staged(_parents(below), "manifest-nodes")
        built.append((level, below))
    many = built[-1][0] > levels if built else False
    link = lambda level: _up(level, levels, 2 if many else 1)
    nodes = [(k, n.count(), n.withColumns(link(k) | {"level": F.lit(k)}).drop("size"))
             for k, n in built]

    given = F.transform("members", lambda m: F.coalesce(m["other"], m["leaf"]))
    fold = F.when(F.col("lone"), given).otherwise(F.transform(given, lambda x, i: F.sha2(
        F.concat(F.array_join(F.slice(leaf, F.lit(1), i), ""), x,
                 F.array_join(F.slice(leaf, i + 2, F.lit(FANOUT)), "")), 256)))
    start = first.withColumns({"folded": fold, "siblings": F.lit("")} | link(1)).select(
        "tree", F.col("at").alias("run"), "folded", "siblings", "subroot", "digest", "up_tree",
        "up_level", "up_at", "place")
    top = _climbed(start, nodes, sent).select("tree", "run", "folded", "siblings", "subroot",
                                              F.col("digest").alias("root"))
    each = runs.join(top, ["tree", "run"]).select(
        "*", F.posexplode("members").alias("i", "m"))
    others = F.filter(leaf, lambda x, i: i != F.col("i"))
    folded = F.get("folded", F.col("i"))
    return each.select(
        "m.doc_id", "m.leaf", "subroot", "root",
        F.sha2(F.concat(F.array_join(others, ""), "siblings"), 256).alias("proof_sha256"),
        folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))
