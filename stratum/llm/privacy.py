"""Replace personal data by keyed surrogates of the same kind and format.

The same value gets the same surrogate everywhere, so references stay intact.
Surrogates are checked against each other and against all real values; the few
that clash are drawn again, so different values stay different.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.common import stored, table

MALE_TITLES = ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"]
_TITLES = "|".join(sorted(MALE_TITLES + FEMALE_TITLES + ["Dr", "Prof"], key=len, reverse=True))
_SECRET_NAME = r"(?i:password|passwd|secret|token|api[_-]?key)[\"']?[ ]?[=:][ ]?[\"']?"
_NAME = r"\p{Lu}\p{Ll}+\p{L}*+(?:-\p{Lu}\p{Ll}+\p{L}*+)*+"

# Kinds in order of precedence; possessive quantifiers and look-behinds keep long runs linear.
KINDS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": rf"(?<![A-Za-z0-9]){_SECRET_NAME}[^\s\"']{{6,}}",
    "access_key": r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "card": r"(?<![\d.])\d(?:[ -]?\d){12,18}(?!\d)",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "phone": r"(?<![\d.+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
    r"|\(\d{3}\)[ ]?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "person": rf"(?<!\p{{L}})(?:(?:{_TITLES})\.? )++({_NAME}(?: {_NAME}){{0,2}})",
}
_of = lambda *kinds: "|".join(KINDS[k] for k in kinds)
# Entities that are known by their form alone; most places are passed over by their first character.
MARKED = (
    rf"{KINDS['email']}|(?=[pPsStTaA])(?:{KINDS['secret']})|(?=[A-Z])(?:{_of('access_key', 'iban')})"
    rf"|(?=[0-9+(])(?:{_of('ip', 'phone', 'ssn')})"
)
# The usual groupings of card numbers, also where other digits stand next to them.
_CARD_GROUPS = r"(?<![\d.])(?=(\d{13,19}(?!\d)|\d{4}(?:[ -]\d{4}){3}(?!\d)|\d{4}[ -]\d{6}[ -]\d{4,5}(?!\d)))"

# Syllables that surrogate names are built from, by script.
SYLLABLES = {
    "latin": "ba be bi bo da de di do fa fe fi ga ge ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro sa se so ta te to va vi",
    "cyrillic": "ба бе би бо ва ве ви да де ди до га за ка ке ко ла ле ли ло ма ме ми мо на не ни но ра ре ри ро са се со та те ти то",
}


def holds_private(text: Column) -> Column:
    """Whether a text may hold an entity; texts without any telling character are passed over cheaply."""
    titled = F.lit(False)
    for title in MALE_TITLES + FEMALE_TITLES + ["Dr", "Prof"]:
        titled = titled | text.contains(f"{title} ") | text.contains(f"{title}. ")
    marked = text.rlike("[@0-9=:]") & (text.rlike(MARKED) | text.rlike(KINDS["card"]))
    return F.coalesce(marked | (titled & text.rlike(KINDS["person"])), F.lit(False))


def _one_of(values: Column) -> Column:
    """A pattern for any of the values, the longest first; for no value it matches nothing."""
    sized = F.transform(values, lambda v: F.struct(F.length(v).alias("n"), v.alias("value")))
    longest_first = F.reverse(F.array_sort(sized))["value"]
    return F.concat(F.lit("(?:"), F.array_join(F.array_append(longest_first, F.lit("(?!)")), "|"), F.lit(")"))


def entity_pattern(text: Column) -> Column:
    """The pattern of all entities of a text, with its card numbers and every mention of the names that follow a title.

    Other runs of digits than those with a valid checksum are no card numbers.
    A name that the text also holds in lower case may be a common word and counts only after a title.
    """
    runs = F.concat(
        F.regexp_extract_all(text, F.lit(KINDS["card"]), F.lit(0)), F.regexp_extract_all(text, F.lit(_CARD_GROUPS), F.lit(1))
    )
    cards = F.filter(F.array_distinct(runs), lambda run: run == _luhn(run))
    titled = F.array_distinct(F.regexp_extract_all(text, F.lit(KINDS["person"]), F.lit(1)))
    names = F.array_distinct(F.concat(titled, F.flatten(F.transform(titled, lambda name: F.split(name, " ")))))
    common = lambda name: F.rlike(text, F.concat(F.lit(r"(?<!\p{L})"), F.lower(name), F.lit(r"(?!\p{L})")))
    free = F.filter(names, lambda name: ~common(name))
    return F.concat(
        F.lit(r"(?<![\d.])"),
        _one_of(cards),
        F.lit(rf"(?!\d|[\w.%+-]*+@)|{MARKED}|(?<!\p{{L}})(?:(?<=(?:{_TITLES})\.? )"),
        _one_of(titled),
        F.lit("|"),
        _one_of(free),
        F.lit(r")(?!\p{L})"),
    )


def _parts(value: Column) -> Column:
    """What gets a surrogate of its own: each word of a name, any other entity as a whole."""
    return F.when(value.rlike(rf"^{_NAME}(?: {_NAME})*$"), F.split(value, " ")).otherwise(F.array(value))


def kind_of(value: Column) -> Column:
    """The kind of a detected entity."""
    out = F.lit("person")
    for kind, pattern in reversed(list(KINDS.items())[:-1]):
        out = F.when(value.rlike(f"^(?:{pattern})$"), kind).otherwise(out)
    return out


def _byte(digest: Column, index: Column) -> Column:
    """A number from 0 to 255 from a hexadecimal digest, for any index."""
    return F.conv(F.substr(digest, F.pmod(index, F.lit(63)) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _scrambled(value: Column, digest: Column) -> Column:
    """Digits become digits and ASCII letters letters of the same case; the rest stays.

    Values whose last 16 characters are hexadecimal digits stay hexadecimal.
    """
    letters = F.when(value.rlike("[0-9a-f]{16}$"), 6).otherwise(26)

    def replaced(char: Column, index: Column) -> Column:
        b = _byte(digest, index)
        letter = lambda first: F.char(F.lit(ord(first)) + F.pmod(b, letters))
        return (
            F.when(char.between("0", "9"), F.pmod(b, F.lit(10)).cast("string"))
            .when(char.between("a", "z"), letter("a"))
            .when(char.between("A", "Z"), letter("A"))
            .otherwise(char)
        )

    return F.array_join(F.transform(F.split(value, ""), replaced), "")


def _fresh(digest: Column, length: Column) -> Column:
    """Lower-case letters and digits from a digest; the first is a letter."""
    signs = "abcdefghijklmnopqrstuvwxyz0123456789"
    sign = lambda i: F.substr(F.lit(signs), F.pmod(_byte(digest, i), F.when(i == 0, 26).otherwise(36)) + 1, F.lit(1))
    return F.array_join(F.transform(F.sequence(F.lit(0), length - 1), sign), "")


def _luhn(number: Column) -> Column:
    """``number`` with its last digit set so that the card checksum holds."""
    body = F.reverse(F.split(F.regexp_replace(F.substr(number, F.lit(1), F.length(number) - 1), r"\D", ""), ""))
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    total = F.aggregate(
        F.transform(body, lambda d, i: F.when(i % 2 == 0, doubled(d.cast("int"))).otherwise(d.cast("int"))),
        F.lit(0),
        lambda total, d: total + d,
    )
    return F.concat(F.substr(number, F.lit(1), F.length(number) - 1), F.pmod(-total, F.lit(10)).cast("string"))


def _name(value: Column, kind: Column, digest: Column, attempt: int) -> Column:
    """Syllables of the name's script; given names have an ending of their gender."""

    def built(script: str, woman: str, man: str) -> Column:
        syllables = F.array(*map(F.lit, SYLLABLES[script].split()))
        parts = [
            F.get(syllables, F.pmod(_byte(digest, F.lit(k)), F.lit(len(SYLLABLES[script].split()))))
            for k in range(3 + attempt)
        ]
        return F.initcap(F.concat(*parts, F.when(kind == "woman", woman).when(kind == "man", man).otherwise("")))

    return F.when(value.rlike(r"^\p{IsCyrillic}"), built("cyrillic", "на", "н")).otherwise(built("latin", "na", "n"))


def surrogate(value: Column, kind: Column, key: str, attempt: int) -> Column:
    """The keyed replacement of one entity; another attempt gives another one.

    Kinds whose format may leave few or no other values grow with the attempts, so a free one is always found.
    """
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(attempt), kind, value), 512)
    mixed = _scrambled(value, digest)

    def keeping(pattern: str) -> Column:
        kept = F.regexp_extract(value, pattern, 0)
        return F.concat(kept, F.substr(mixed, F.length(kept) + 1))

    octets = F.array_join(
        F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (F.pmod(_byte(digest, i), F.lit(254)) + 1).cast("string")), "."
    )
    # Addresses move below the reserved top-level domain "example".
    address = F.concat(F.regexp_extract(mixed, r"^[^@]+@[^.]+", 0), F.lit(".example"))
    if attempt:
        address = F.concat(_fresh(digest, F.lit(attempt)), address)
    name = F.regexp_extract(value, f"^{_SECRET_NAME}", 0)
    secret = F.concat(name, _fresh(digest, F.length(value) - F.length(name) + attempt))
    # Short numbers with a country code have few others of their length.
    more_digits = F.substr(F.translate(digest, "abcdef", "012345"), F.lit(1), F.lit(attempt // 4))
    return (
        F.when(kind == "email", address)
        .when(kind == "secret", secret)
        .when(kind == "access_key", keeping("^AKIA"))
        .when(kind == "ip", octets)
        .when(kind == "card", _luhn(mixed))
        .when(kind == "iban", keeping("^[A-Z]{2}"))
        .when(kind == "phone", F.concat(keeping(r"^\+\d{1,3}"), more_digits))
        .when(kind.isin("person", "woman", "man"), _name(value, kind, digest, attempt))
        .otherwise(mixed)
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``value, kind, surrogate`` for distinct values; no surrogate is given twice or equals a real value.

    ``entities`` has ``value`` and ``woman``: for given names, whether a woman's title came before it.
    """
    kind = kind_of(F.col("value"))
    named = F.when(F.col("woman"), "woman").when(~F.col("woman"), "man").otherwise("person")
    waiting = entities.select("value", F.when(kind == "person", named).otherwise(kind).alias("kind"))
    taken = entities.select(F.col("value").alias("surrogate"))
    done, attempt = [], 0
    while True:
        drawn = waiting.withColumn("surrogate", surrogate(F.col("value"), F.col("kind"), key, attempt))
        first = drawn.groupBy("surrogate").agg(F.min("value").alias("value")).join(taken, "surrogate", "left_anti")
        given = stored(drawn.join(first, ["surrogate", "value"], "left_semi").select("value", "kind", "surrogate"))
        done.append(given)
        waiting = stored(waiting.join(given, "value", "left_anti"))
        if waiting.isEmpty():
            return reduce(DataFrame.union, done)
        taken = taken.union(given.select("surrogate"))
        attempt += 1


def replace_private(docs: DataFrame, key: str = "stratum") -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced, and ``n_private``, their number.

    Use a secret ``key``: whoever knows it can test guesses.  Detects the kinds of
    :data:`KINDS`; persons by a title, and then every mention of their names in the same text.  Null and empty texts stay as they are with
    ``n_private`` 0.  Repeated rows and equal texts get equal results.  A column named
    ``n_private`` is replaced; all others stay.
    """
    docs = docs.drop("n_private")
    holds = holds_private(F.col("text"))
    # Equal texts hold equal entities, so a digest of the text finds a row's surrogates.
    found = stored(
        docs.filter(holds)
        .select(F.md5("text").alias("_digest"), "text", entity_pattern(F.col("text")).alias("pattern"))
        .select(
            "_digest",
            F.array_distinct(
                F.flatten(F.transform(F.regexp_extract_all("text", F.col("pattern"), F.lit(0)), _parts))
            ).alias("values"),
            F.regexp_extract_all("text", F.lit(KINDS["person"]), F.lit(0)).alias("persons"),
        )
        .dropDuplicates(["_digest"])
    )
    person = found.select(F.explode("persons").alias("person"))
    names = F.split(F.regexp_extract("person", KINDS["person"], 1), " ")
    woman = F.col("person").rlike(rf"^(?:.* )?(?:{'|'.join(FEMALE_TITLES)})\.? ")
    given_names = person.filter(F.size(names) > 1).groupBy(names[0].alias("value")).agg(F.max(woman).alias("woman"))
    values = found.select("_digest", F.explode("values").alias("value"))
    entities = stored(values.select("value").distinct().join(given_names, "value", "left"))
    given = (
        values.join(assign_surrogates(entities, key), "value")
        .groupBy("_digest")
        .agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("_surrogates"))
    )
    replaced = lambda value: F.array_join(
        F.transform(_parts(value), lambda part: F.try_element_at("_surrogates", part)), " "
    )
    pieces = F.zip_with(
        F.split("text", F.col("_pattern")),
        F.array_append(F.transform("_values", replaced), F.lit("")),
        lambda gap, new: F.concat(gap, new),
    )
    changed = (
        docs.filter(holds)
        .withColumn("_digest", F.md5("text"))
        .join(given, "_digest", "left")
        .withColumn("_pattern", entity_pattern(F.col("text")))
        .withColumn("_values", F.regexp_extract_all("text", F.col("_pattern"), F.lit(0)))
    )
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rewritten = [F.array_join(pieces, "").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return (
        docs.filter(~holds)
        .select(*columns, F.lit(0).alias("n_private"))
        .union(changed.select(*rewritten, F.size("_values").alias("n_private")))
    )


def private_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return replace_private(table(spark, tables_dir, "documents"))
