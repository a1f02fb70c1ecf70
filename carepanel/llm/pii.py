"""Replace personal data and secrets in texts by surrogates of the same kind.

Mentions are found by pattern. Different spellings of an entity (``+1 (212) 555-0100`` and
``+1 212 555 0100``) have one canonical form, and each canonical form one surrogate, drawn from a
keyed digest: digits for digits, letters for letters of the same script, a given name of the same
gender for a given name. Surrogates are poured back into the format of each mention. Names are
found by the title before them, and replaced wherever else they stand in the same document. Two
entities never share a surrogate, and no surrogate is another entity of the corpus: entities for
which that fails draw again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepanel.llm.staging import staged, text_or_empty

# Titles that tell the gender of the name after them.
MALE = "Mr|Herr|Monsieur|Señor|Господин"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Señora|Госпожа"
# Given names to draw from, by gender and script.
GIVEN = {
    ("male", "latin"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karim Leo Marco "
                       "Noel Oscar Paul Rafael Simon Tomas Victor",
    ("female", "latin"): "Alma Berta Clara Dora Elsa Flora Greta Helena Irene Julia Karla Lea "
                         "Marta Nora Olga Paula Rosa Sara Teresa Vera",
    ("male", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Марк Олег Павел",
    ("female", "cyrillic"): "Алина Вера Галина Дарья Елена Жанна Ирина Лидия Мария Нина Ольга "
                            "Полина",
}

# A name ends with a letter, and before a possessive s.
_NAME = r"\p{Lu}(?:(?!['’]s\b)['’-]?\p{L}){1,30}"
# Kind: pattern, in the order in which they are tried. The value alone is replaced.
PATTERNS = {
    "email": r"(?<![\w.+-])[A-Za-z0-9_+-][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]{1,63}"
             r"(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "cloud key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "secret": r"""(?i:(?<=\b(?:password|passwd|pwd|secret|token|api_key|apikey)"""
              r"""\s{0,3}[=:]\s{0,3}["']?)(?<![\s=:"'](?=[\s"']))[^\s"'<>]{6,})""",
    "long token": r"\b(?=[a-f]*[0-9])[0-9a-f]{32,}\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)"
          r"(?!\.?\d)",
    "card": r"(?<![\d-])[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?![\d-])",
    "social security": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4}"
             r"(?![\w-])|(?<![\w+])\+\d{8,15}(?!\w)",
    "person": rf"\b(?:{MALE}|{FEMALE})\.? {_NAME}(?: {_NAME})?",
}
# One pattern for a single pass; groups become anonymous, and the card's back reference is 1.
ANY = "|".join(PATTERNS.values())
HINT = r"[0-9@]|(?i:password|passwd|pwd|secret|token|api_?key)|\b(?:" + f"{MALE}|{FEMALE})"


def _mentions(text: Column) -> Column:
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(f"({ANY})".replace(
        r"\1", r"\2")), F.lit(1))).otherwise(F.array().cast("array<string>"))


def _kind(mention: Column) -> Column:
    """The first kind whose pattern fits a mention; a secret is known by its surroundings."""
    kind = None
    for name, pattern in PATTERNS.items():
        if name != "secret":
            fits = mention.rlike(f"^(?:{pattern})$")
            kind = F.when(fits, name) if kind is None else kind.when(fits, name)
    return kind.otherwise("secret")


def _bare(mention: Column) -> Column:
    return F.regexp_replace(mention, r"[^\p{L}\p{N}]", "")


def _entities(kind: Column, mention: Column) -> Column:
    """Canonical (kind, value) of a mention; a person has one for each part of the name."""
    words = F.split(F.regexp_replace(mention, rf"^(?:{MALE}|{FEMALE})\.? ", ""), " ")
    gender = F.when(mention.rlike(f"^(?:{MALE})\\b"), "male").otherwise("female")
    script = F.when(mention.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    whole = F.struct(kind.alias("kind"), F.when(
        kind == "email", F.lower(mention)).when(kind == "ip", mention).when(
        kind == "secret", mention).otherwise(_bare(mention)).alias("value"))
    part = lambda what, value: F.struct(F.concat(F.lit(what), script).alias("kind"),
                                        value.alias("value"))
    given = F.struct(F.concat(gender, F.lit(" "), script).alias("kind"), words[0].alias("value"))
    return F.when((kind == "person") & (F.size(words) > 1),
                  F.array(given, part("family ", F.get(words, F.lit(1))))).when(
        kind == "person", F.array(part("family ", words[0]))).otherwise(F.array(whole))


def _drawn(key: str, kind: Column, value: Column, attempt: Column) -> Column:
    """The surrogate of a canonical value at an attempt."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, attempt.cast("string")), 256)
    number = lambda i, n: F.pmod(F.xxhash64(digest, i), F.lit(n)).cast("int")
    pick = lambda letters, i: F.substr(F.lit(letters), number(i, len(letters)) + 1, F.lit(1))
    hexadecimal = value.rlike("^[0-9a-f]+$")
    fixed = (F.when(kind == "cloud key", 4).when(kind == "iban", 2).when(kind == "card", 1)
             .when((kind == "phone") & value.rlike("^1\\d{10}$"), 1)
             .when(kind == "email", -1).otherwise(0))
    last_label = F.length(value) - F.length(F.substring_index(value, ".", -1))
    kept = lambda i: F.when(kind == "email", i >= last_label).otherwise(i < fixed)
    poured = F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        kept(i), c).when(c.rlike("[0-9]"), pick("0123456789", i)).when(
        hexadecimal, pick("abcdef", i)).when(
        c.rlike("[a-z]"), pick("abcdefghijklmnopqrstuvwxyz", i)).when(
        c.rlike("[A-Z]"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", i)).when(
        c.rlike(r"\p{IsCyrillic}"), pick("абвгдежзиклмнопрстуфхцчшэюя", i)).when(
        c.rlike(r"[\p{L}\p{N}]"), pick("abcdefghijklmnopqrstuvwxyz", i)).otherwise(c)), "")
    # One letter more with every further attempt, so that short values can't run out.
    more = F.array_join(F.transform(
        F.slice(F.sequence(F.lit(0), attempt), F.lit(2), attempt),
        lambda i: pick("abcdefghijklmnopqrstuvwxyz", -i)), "")
    address = F.concat_ws(".", *[(number(F.lit(i), 254) + 1).cast("string") for i in range(4)])

    def several(names: list[str]) -> Column:
        """One name, and one more with every further attempt."""
        return F.array_join(F.transform(F.sequence(F.lit(0), attempt), lambda i: F.get(
            F.array(*map(F.lit, names)), number(i, len(names)))), "-")

    drawn = F.when(kind == "ip", address).when(kind == "card", _with_check_digit(poured, value))
    for (gender, script), names in GIVEN.items():
        drawn = drawn.when(kind == f"{gender} {script}", several(names.split(" ")))
    for script, starts, ends in (("latin", "BDFGHKLMNPRSTV", "aeiou"),
                                 ("cyrillic", "БДГКЛМНПРСТВ", "аеиоу")):
        syllables = [pick(ends if i % 2 else starts.lower() if i else starts, F.lit(i))
                     for i in range(8)]
        drawn = drawn.when(kind == f"family {script}", F.concat(*syllables))
    return drawn.when(kind.isin("email", "secret"), F.concat(more, poured)).otherwise(poured)


def _luhn(number: Column) -> Column:
    """Luhn sum of a string of digits, modulo 10."""
    digits = F.transform(F.split(F.reverse(number), ""), lambda c: c.cast("int"))
    return F.aggregate(F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(
        d > 4, 2 * d - 9).otherwise(2 * d)), F.lit(0), lambda a, b: a + b) % 10


def _with_check_digit(drawn: Column, value: Column) -> Column:
    """A drawn card number is valid if the replaced one is."""
    body = F.substr(drawn, F.lit(1), F.length(drawn) - 1)
    check = (10 - _luhn(F.concat(body, F.lit("0")))) % 10
    return F.when(_luhn(value) == 0, F.concat(body, check.cast("string"))).otherwise(drawn)


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``surrogate`` for each distinct (``kind``, ``value``), drawn anew until all differ."""
    entities = staged(entities.select("kind", "value").distinct(), "entities")
    # A surrogate may not be a value of the corpus, whatever its kind.
    taken = entities.select(F.col("value").alias("surrogate")).distinct()
    open_, settled, attempt = entities, None, 0
    while True:
        drawn = staged(open_.withColumn("surrogate", _drawn(
            key, F.col("kind"), F.col("value"), F.lit(attempt))), "drawn")
        free = drawn.join(taken, "surrogate", "left_anti")
        first = free.groupBy("surrogate").agg(F.min(F.struct("kind", "value")).alias("e"))
        first = staged(first.select("e.kind", "e.value", "surrogate"), "surrogates")
        settled = first if settled is None else settled.unionByName(first)
        open_ = staged(drawn.join(first, ["kind", "value"], "left_anti")
                       .select("kind", "value"), "collisions")
        if open_.isEmpty():
            return settled
        taken = taken.union(first.select("surrogate"))
        attempt += 1


def _poured(mention: Column, kind: Column, parts: Column) -> Column:
    """The surrogate of a mention in the mention's own format."""
    title = F.regexp_extract(mention, rf"^(?:{MALE}|{FEMALE})\.? ", 0)
    place = lambda i: F.length(_bare(F.substr(mention, F.lit(1), i + 1)))
    formatted = F.array_join(F.transform(F.split(mention, ""), lambda c, i: F.when(
        c.rlike(r"[\p{L}\p{N}]"), F.substr(parts[0], place(i), F.lit(1))).otherwise(c)), "")
    return (F.when(kind == "person", F.concat(title, F.array_join(parts, " ")))
            .when(kind.isin("email", "ip", "secret"), parts[0]).otherwise(formatted))


def _names(mention: Column, parts: Column) -> Column:
    """What a titled name may be called elsewhere: the whole name and each part, also in capitals,
    with the surrogates."""
    name = F.regexp_replace(mention, rf"^(?:{MALE}|{FEMALE})\.? ", "")
    pair = lambda m, s: F.struct(m.alias("mention"), s.alias("surrogate"))
    names = F.concat(F.array(pair(name, F.array_join(parts, " "))),
                     F.zip_with(F.split(name, " "), parts, pair))
    return F.concat(names, F.transform(names, lambda x: pair(F.upper(x["mention"]),
                                                             F.upper(x["surrogate"]))))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced``, the number of mentions replaced.

    All other columns and rows stay, but ``n_replaced`` is overwritten if it exists. The same
    ``key`` and corpus give the same surrogates, which can't be traced back without the key. A
    null text stays null with 0 replacements.
    """
    docs = docs.drop("n_replaced")
    text = text_or_empty(docs)
    found = docs.select("doc_id", F.explode(F.array_distinct(_mentions(text))).alias("mention"))
    found = staged(found.distinct().withColumn("kind", _kind(F.col("mention"))), "mentions")
    parts = found.select("mention", "kind").distinct().select(
        "mention", F.col("kind").alias("of"),
        F.posexplode(_entities(F.col("kind"), F.col("mention"))).alias("place", "entity"))
    names = surrogates(parts.select("entity.*"), key).select(
        F.struct("kind", "value").alias("entity"), "surrogate")
    poured = (parts.join(names, "entity").groupBy("mention", "of")
              .agg(F.sort_array(F.collect_list(F.struct("place", "surrogate"))).alias("parts"))
              .select("mention", _poured(F.col("mention"), F.col("of"),
                                         F.col("parts.surrogate")).alias("surrogate"),
                      F.when(F.col("of") == "person", _names(
                          F.col("mention"), F.col("parts.surrogate"))).alias("names")))
    by_doc = (found.join(poured, "mention").groupBy("doc_id")
              .agg(F.sort_array(F.collect_set(F.struct("mention", "surrogate"))).alias("_titled"),
                   F.sort_array(F.array_distinct(F.flatten(F.collect_list("names"))), asc=False)
                   .alias("_names")).withColumnRenamed("doc_id", "_doc_id"))

    # Only documents with mentions are shuffled to meet their surrogates.
    has = F.size(_mentions(text)) > 0
    joined = docs.where(has).join(by_doc, F.col("doc_id").eqNullSafe(F.col("_doc_id")))
    # Names in falling order, so that a whole name is tried before its first part.
    pattern = F.when(F.size("_names") == 0, ANY).otherwise(F.concat(
        F.lit(ANY + r"|(?<![\p{L}\p{M}\p{N}])(?:"), F.array_join("_names.mention", "|"),
        F.lit(r")(?![\p{L}\p{M}\p{N}])")))
    joined = joined.withColumn("_gaps", F.split("text", pattern, -1)).withColumn(
        "_found", F.regexp_extract_all("text", F.concat(F.lit("("), F.replace(
            pattern, F.lit(r"\1"), F.lit(r"\2")), F.lit(")")), F.lit(1)))
    new = F.transform("_found", lambda m: F.get(F.filter(
        F.concat("_titled", "_names"), lambda x: x["mention"] == m), F.lit(0))["surrogate"])
    filled = F.array_join(F.zip_with("_gaps", new, lambda g, s: F.concat(
        g, F.coalesce(s, F.lit("")))), "")
    replaced = joined.withColumns({"n_replaced": F.size("_found"), "text": filled}).drop(
        "_doc_id", "_titled", "_names", "_gaps", "_found")
    return replaced.unionByName(docs.where(~has).withColumn("n_replaced", F.lit(0)))
