"""Replace personal data with keyed surrogates of the same kind, in Spark's own functions throughout.

The same person, address or number gets the same surrogate everywhere (for one key), and different
ones stay different. A surrogate keeps the format: digits stay digits, letters stay letters of the same
case, separators stay where they are. Names keep gender and script. Where so many entities share a format
that it runs out of surrogates, further ones get longer.

Surrogates come from a keyed hash, so documents need no shared table. Only where a surrogate equals
another one, or a real entity of the corpus, is the later entity hashed anew; those few exceptions are
joined to the documents that hold them.

A surname on its own, or after a title, belongs to the first person in the document whose full name ends in it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import let
from .work import Scratch, saved

# First names by script and gender. They mark a name in a text and stand in for others.
FIRST_NAMES = {
    ("latin", "f"): ["Aisha", "Alice", "Amanda", "Amina", "Ana", "Andrea", "Angela", "Anna", "Anne", "Barbara", "Camille", "Carmen",
                     "Caroline", "Catherine", "Chloe", "Claire", "Deborah", "Elena", "Elizabeth", "Emily", "Emma", "Fatima", "Fatma",
                     "Giulia", "Greta", "Hannah", "Helen", "Ingrid", "Isabel", "Jane", "Jennifer", "Jessica", "Julia", "Karen", "Kavita",
                     "Laura", "Linda", "Lisa", "Lucia", "Margaret", "Maria", "Marie", "Mary", "Michelle", "Nancy", "Nina", "Olivia",
                     "Patricia", "Priya", "Rachel", "Rebecca", "Sandra", "Sarah", "Sofia", "Sophie", "Stephanie", "Susan", "Yuki"],
    ("latin", "m"): ["Ahmed", "Albert", "Ali", "Andrew", "Anthony", "Antonio", "Arjun", "Brian", "Carlos", "Charles", "Christopher", "Daniel",
                     "David", "Diego", "Edward", "Eric", "Felix", "Francesco", "George", "Giovanni", "Hans", "Hassan", "Henri", "Hiroshi",
                     "Ibrahim", "James", "Jan", "Jason", "John", "Joseph", "José", "Juan", "Karl", "Kenneth", "Kevin", "Louis", "Luis",
                     "Mario", "Matthew", "Mehmet", "Michael", "Mohamed", "Mohammed", "Omar", "Pablo", "Patrick", "Paul", "Pedro", "Peter",
                     "Pierre", "Rahul", "Richard", "Robert", "Ryan", "Stephen", "Steven", "Thomas", "Timothy", "William"],
    ("cyrillic", "f"): ["Анна", "Галина", "Екатерина", "Елена", "Ирина", "Людмила", "Мария", "Наталья", "Ольга", "Светлана", "София", "Татьяна"],
    ("cyrillic", "m"): ["Александр", "Алексей", "Андрей", "Борис", "Виктор", "Владимир", "Дмитрий", "Иван", "Михаил", "Николай", "Олег", "Павел",
                        "Сергей"],
}
# Titles by gender; those under "any" say nothing about it.
TITLES = {"f": ["Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Señora", "Sra", "Госпожа"],
          "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"],
          "any": ["Dr", "Doctor", "Prof", "Professor"]}
# Surnames of surrogates are built from syllables, with the endings that go with gender and script.
SYLLABLES = {"latin": ["ba", "cor", "del", "fen", "gar", "hol", "jas", "ken", "lin", "mar", "nor", "pel", "ros", "sten", "tov", "wil"],
             "cyrillic": ["ба", "вол", "гор", "ден", "жар", "зим", "кал", "лин", "мор", "нов", "пет", "рос", "сол", "тар", "фед", "чер"]}
ENDINGS = {("latin", "f"): "", ("latin", "m"): "", ("cyrillic", "f"): "ова", ("cyrillic", "m"): "ов"}

# Attempts at a surrogate of the original's length, before it grows by a digit with each further one.
SAME_LENGTH_ATTEMPTS = 4
# Country codes of phone numbers: those of one and two digits, and all others of three. Separators may stand between.
_GAP = r"[ .()-]*"
COUNTRY_CODE = rf"^\+(?:[17]|2{_GAP}[07]|3{_GAP}[0-469]|4{_GAP}[013-9]|5{_GAP}[1-8]|6{_GAP}[0-6]|8{_GAP}[1246]|9{_GAP}[0-58]|\d{_GAP}\d{_GAP}\d)"
# What stays at the start of a number: a country code, that of a bank account too, or the 0 before an area code.
KEPT_START = rf"{COUNTRY_CODE}|^[A-Z]{{2}}(?=\d\d[A-Z0-9 ]+$)|^0(?=[\d -]+$)"

_ANY_NAME = "|".join(n for names in FIRST_NAMES.values() for n in names)
_ANY_TITLE = "|".join(t for titles in TITLES.values() for t in titles)
_CAPITALISED = r"\p{Lu}\p{Ll}+(?:[-']\p{Lu}\p{Ll}+)?"
_END = r"(?![\p{L}\p{N}])"
# What counts as personal data, in the order in which a match is explained. All begin at the start of a
# word or number. Possessive quantifiers (*+) pass over an ordinary word once.
PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]*+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "secret": r"(?:[0-9a-f]{32,}+|(?:sk|pk|ghp|key)[-_][A-Za-z0-9]{16,}+|AKIA[A-Z0-9]{16})" + _END,
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?" + _END,
    "ip": r"(?<!\d\.)(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "ipv6": r"(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[Ff][Ee]80:|(?:[0-9A-Fa-f]{1,4}:){2,6})(?::[0-9A-Fa-f]{1,4}){1,6})" + _END,
    "card": r"(?:\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})" + _END,
    "phone": r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}"
             r"|\d{3}[ .-]\d{3}[ .-]\d{4}|\d{3}-\d{2}-\d{4}|0\d{2,4}[ -]\d{3,4}[ -]?\d{3,4})" + _END,
    "name": rf"(?=\p{{Lu}})(?:(?:{_ANY_TITLE})\.? {_CAPITALISED}(?: {_CAPITALISED})?|(?:{_ANY_NAME}) {_CAPITALISED})" + _END,
}
ANY = r"(?<![\p{L}\p{N}])(?:" + "|".join(PATTERNS.values()) + ")"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, r"\D", "")


def entity_kind(found: Column) -> Column:
    """Which of the patterns a match belongs to; null for a long number whose check digit is not that of a card."""
    kinds = [(kind, found.rlike(f"^(?:{pattern})$") & (F.call_function("luhn_check", _digits(found)) if kind == "card" else F.lit(True)))
             for kind, pattern in PATTERNS.items()]
    return reduce(lambda done, k: done.when(k[1], k[0]), kinds[1:], F.when(kinds[0][1], kinds[0][0]))


def _without_title(name: Column) -> Column:
    return F.regexp_replace(name, rf"^(?:{_ANY_TITLE})\.? ", "")


def identity(found: Column, kind: Column) -> Column:
    """What all spellings of an entity have in common: digits without separators, addresses without case.

    Numbers of ten digits without a country code are North American.
    """
    return F.concat_ws(":", kind, F.when(kind.isin("card", "phone"), F.regexp_replace(F.regexp_replace(found, r"[^\d+]", ""), r"^(?=[1-9]\d{9}$)", "+1"))
                       .when(kind == "iban", F.replace(found, F.lit(" "), F.lit("")))
                       .when(kind == "name", _without_title(found)).otherwise(F.lower(found)))


def _pick(values: list[str], seed: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.pmod(seed, F.lit(len(values))) + 1).cast("int"))


def _name(found: Column, who: Column, digits: Column, attempt: Column) -> Column:
    """A name of the same gender and script, with the title and as many parts as the original.

    The surname has a syllable more with each attempt.
    """
    seed = F.conv(F.substring(digits, 1, 12), 16, 10).cast("long")
    title = F.regexp_extract(found, rf"^(?:{_ANY_TITLE})\.? ", 0)
    first = F.regexp_extract(who, r"^\S+(?= )", 0)
    women = [n for (_, gender), names in FIRST_NAMES.items() if gender == "f" for n in names]
    bare = F.regexp_replace(title, r"\.? $", "")
    female = F.when(bare.isin(TITLES["f"] + TITLES["m"]), bare.isin(TITLES["f"])).otherwise(first.isin(women))

    def more(script: str) -> Column:
        return F.when(attempt > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(attempt, F.lit(1))), lambda i: _pick(
            SYLLABLES[script], F.conv(F.substring(digits, 13 + i % 52, F.lit(1)), 16, 10).cast("int"))), "")).otherwise("")

    def full(script: str, gender: str) -> Column:
        last = F.concat(*(_pick(SYLLABLES[script], F.shiftright(seed, 4 * i)) for i in range(4)), more(script), F.lit(ENDINGS[script, gender]))
        given = F.when(first != "", F.concat(_pick(FIRST_NAMES[script, gender], F.shiftright(seed, 24)), F.lit(" "))).otherwise("")
        return F.concat(title, given, F.initcap(last))

    cyrillic = found.rlike(r"\p{IsCyrillic}")
    return (F.when(cyrillic & female, full("cyrillic", "f")).when(cyrillic, full("cyrillic", "m"))
            .when(female, full("latin", "f")).otherwise(full("latin", "m")))


def _same_format(found: Column, digits: Column) -> Column:
    """``found`` with each letter and digit replaced after the hexadecimal ``digits``; separators count for nothing.

    The first new digit is never 0. Country codes, the 0 before an area code and top-level domains stay as they are.
    """
    code = F.regexp_extract(found, KEPT_START, 0)
    kept = F.length(F.regexp_extract(found, r"(?<=@).*(\.[^.]+)$", 1))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("n"))

    def step(done: Column, char: Column) -> Column:
        value = F.conv(F.substring(digits, F.pmod(done["n"] * 2, F.lit(62)) + 1, F.lit(2)), 16, 10).cast("int")
        letter = F.char(value % 26 + 97)
        new = (F.when(char.rlike(r"^\d$"), F.when(done["n"] == 0, value % 9 + 1).otherwise(value % 10).cast("string"))
               .when(char.rlike(r"^\p{Lu}$"), F.upper(letter)).when(char.rlike(r"^\p{L}$"), letter).otherwise(char))
        return F.struct(F.concat(done["text"], new).alias("text"),
                        (done["n"] + char.rlike(r"^[\p{L}\d]$").cast("int")).alias("n"))

    changed = F.filter(F.split(F.substring(found, F.length(code) + 1, F.length(found) - F.length(code) - kept), ""), lambda c: c != "")
    return F.concat(code, F.aggregate(changed, start, step, lambda done: done["text"]), F.right(found, kept))


def surrogate(found: Column, kind: Column, key: str, attempt: Column) -> Column:
    """The replacement of one entity; other attempts give other replacements."""
    who = identity(found, kind)
    # The owner's key goes in front and behind, so that the hash cannot be continued without it.
    return let(F.sha2(F.concat_ws("|", F.lit(key), who, attempt.cast("string"), F.lit(key)), 256), lambda digits: (
        F.when(kind == "name", _name(found, _without_title(found), digits, attempt))
        .when(kind == "card", _with_check_digit(_longer(_same_length(found, kind, digits), kind, digits, attempt)))
        .otherwise(_longer(_same_length(found, kind, digits), kind, digits, attempt))))


def _with_check_digit(number: Column) -> Column:
    """``number`` with its last digit changed to the check digit that cards have."""
    start = F.left(number, F.length(number) - 1)
    return F.concat(start, F.get(F.filter(F.array(*map(F.lit, "0123456789")), lambda d: F.call_function("luhn_check", F.concat(_digits(start), d))), F.lit(0)))


def _same_length(found: Column, kind: Column, digits: Column) -> Column:
    return (F.when((kind == "secret") & found.rlike("^[0-9a-f]+$"), F.substring(F.repeat(digits, 8), F.lit(1), F.length(found)))
            .when(kind == "ip", F.concat_ws(".", *(
                (F.conv(F.substring(digits, 1 + 4 * i, 4), 16, 10).cast("int") % 254 + 1).cast("string") for i in range(4))))
            .when(kind == "ipv6", F.array_join(F.transform(F.split(F.lower(found), ""), lambda c, i: F.when(
                c.isin(":", ""), c).otherwise(F.substring(digits, i + 1, F.lit(1)))), ""))
            .otherwise(_same_format(found, digits)))


def _longer(new: Column, kind: Column, digits: Column, attempt: Column) -> Column:
    """``new`` with further digits if too many attempts failed; in front of an address, else behind."""
    extra = F.translate(F.substring(F.reverse(digits), F.lit(1), F.greatest(attempt - SAME_LENGTH_ATTEMPTS + 1, F.lit(0))), "abcdef", "012345")
    return F.when(kind == "email", F.concat(extra, new)).otherwise(F.concat(new, extra))


def _exceptions(entities: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """``(who, attempt)`` of entities whose first surrogate is taken.

    A surrogate is taken if it is a real entity, or also that of an entity that comes earlier in
    order. Those entities try again, against all surrogates given so far, until none is left.
    """
    def named(frame: DataFrame, attempt: int) -> DataFrame:
        new = surrogate(F.col("found"), F.col("kind"), key, F.lit(attempt))
        return frame.select("who", "found", "kind", F.lit(attempt).alias("attempt"), identity(new, F.col("kind")).alias("new"))

    real = entities.select(F.col("who").alias("new")).distinct()
    given, trying, attempt = None, entities, 0
    while True:
        tried = scratch.saved(named(trying, attempt), "surrogates")
        first = tried.groupBy("new").agg(F.min("who").alias("who"))
        free = first.join(real, "new", "left_anti")
        if given is not None:
            free = free.join(given, "new", "left_anti")
        won = scratch.saved(tried.join(free, ["new", "who"], "left_semi"), "surrogates")
        trying = scratch.saved(tried.join(won, "who", "left_anti").select("who", "found", "kind"), "surrogates")
        given = won if given is None else given.unionByName(won)
        if trying.isEmpty():
            return given.where("attempt > 0").select("who", "attempt")
        attempt += 1


def _sealed(who: Column, key: str) -> Column:
    """A keyed hash that stands for an entity in tables that stay on disk."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit("sealed"), who, F.lit(key)), 256)


def _surname(name: Column) -> Column:
    return F.regexp_extract(name, r"\S+$", 0)


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced; all rows and other columns stay as they are.

    Finds e-mail and IP addresses, phone, card and bank account numbers, secrets (long hexadecimal
    strings and usual key formats) and personal names after a title or with a common first name, and then those
    people's surnames wherever they stand in the same text.
    Null and empty texts stay so; rows with a null id and repeated rows are treated like any other.
    Without collisions the result depends on nothing but ``key`` and the text itself. Tables with what was found are
    deleted before this returns.
    """
    text, pattern = F.col(text_col), F.lit(ANY)
    with Scratch(docs.sparkSession) as scratch:
        # One mention per document and entity is enough to find collisions.
        found = F.explode(F.array_distinct(F.regexp_extract_all(text, pattern, F.lit(0))))
        mentions = (docs.select(F.col(id_col).alias("_id"), found.alias("found"))
                    .withColumn("kind", entity_kind(F.col("found"))).where("kind IS NOT NULL")
                    .select("_id", "found", "kind", identity(F.col("found"), F.col("kind")).alias("who")))
        mentions = scratch.saved(mentions, "mentions")
        entities = mentions.groupBy("who", "kind").agg(F.min("found").alias("found"))
        again = _exceptions(entities, key, scratch)
        again = saved(mentions.join(again, "who").groupBy("_id").agg(F.map_from_entries(
            F.collect_set(F.struct(_sealed(F.col("who"), key).alias("who"), "attempt"))).alias("_attempts")), "exceptions")

    def new_entity(entity: Column, kind: Column) -> Column:
        attempts = again["_attempts"]
        attempt = F.when(attempts.isNotNull(), F.element_at(attempts, _sealed(identity(entity, kind), key)))
        return surrogate(entity, kind, key, F.coalesce(attempt, F.lit(0)))

    def people(found: Column) -> Column:
        """Old and new surnames of those whose full names were found, in order."""
        full = F.filter(found, lambda x: x.rlike(rf"^(?:(?:{_ANY_TITLE})\.? )?{_CAPITALISED} {_CAPITALISED}$")
                        & ~x.rlike(rf"^(?:{_ANY_TITLE})\.? {_CAPITALISED}$"))
        return F.transform(F.array_distinct(full), lambda x: F.struct(
            _surname(x).alias("old"), _surname(new_entity(x, F.lit("name"))).alias("new")))

    def replaced(known: Column) -> Column:
        surnames = F.array_join(F.array_distinct(F.transform(known, lambda p: p["old"])), "|")
        also = F.when(surnames != "", F.concat(F.lit(f"{ANY}|(?<![\\p{{L}}\\p{{N}}])(?:"), surnames, F.lit(f"){_END}"))).otherwise(pattern)

        def one(entity: Column) -> Column:
            person = F.get(F.filter(known, lambda p: p["old"] == _surname(entity)), F.lit(0))["new"]
            title = F.regexp_extract(entity, rf"^(?:(?:{_ANY_TITLE})\.? )?(?={_CAPITALISED}$)", 0)
            alone = entity.rlike(rf"^(?:(?:{_ANY_TITLE})\.? )?{_CAPITALISED}$")
            return F.coalesce(F.when(alone, F.concat(title, person)), let(entity_kind(entity), lambda kind: F.when(
                kind.isNotNull(), new_entity(entity, kind))), entity)

        return let(also, lambda all_kinds: let(F.split(text, all_kinds, -1), lambda parts: F.concat(
            F.get(parts, F.lit(0)), F.array_join(F.transform(F.regexp_extract_all(text, all_kinds, F.lit(0)), lambda entity, i: F.concat(
                one(entity), F.get(parts, i + 1))), ""))))

    new_text = let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.when(
        F.size(found) > 0, let(people(found), replaced)).otherwise(text))
    joined = docs.join(again, docs[id_col].eqNullSafe(again["_id"]), "left")
    return joined.select(*(new_text.alias(c) if c == text_col else docs[c] for c in docs.columns))
