"""Replace personal data by keyed surrogates of the same type and format, in DataFrame functions only.

The same entity gets the same surrogate in the whole corpus, and different
entities get different ones, whatever their spelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import saved

# Loops over groups are possessive (++), as Java's other ones recurse and fail on long words.
# A closing 's is not part of a name.
WORD = r"\p{Lu}(?:\p{L}|-(?=\p{L})|'(?=\p{L})(?![sS](?!\p{L})))++"
MALE, FEMALE = "Mr|Herr|Monsieur|Señor|г-н", "Mrs|Ms|Frau|Madame|Señora|г-жа"
E_MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
NUMBERS = "|".join([
    r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",      # IPv4 address
    r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",                 # phone, area in brackets
    r"(?<![\d+])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)",                                           # phone, country code
    r"(?<![\d+-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d-])",                                               # phone, three groups
    r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",                                                         # payment card
])
TITLE_AND_NAME = rf"(?<![\p{{L}}])(?:{MALE}|{FEMALE})\.? {WORD}(?: {WORD})?"
# The first character rules out most places of a text before anything else is tried.
TITLED = rf"(?=[{''.join(sorted({t[0] for t in f'{MALE}|{FEMALE}'.split('|')}))}]){TITLE_AND_NAME}"
UNMAILED = rf"(?=[\d(+])(?:{NUMBERS})|{TITLED}"
PATTERN = f"{E_MAIL}|{UNMAILED}"
# In a text with a name after a title, each other capitalised word may mention it again.
PATTERN_AND_WORDS = rf"{PATTERN}|(?<!\p{{L}}){WORD}"
# Sixteen syllables of each script, picked by the hexadecimal digits of a keyed hash.
SYLLABLES = {
    "latin": "ba be da do ka ke la lo ma mi na ne ra ri ta vo",
    "cyrillic": "ба бе да до ка ке ла ло ма ми на не ра ри та во",
    "greek": "βα βε δα δο κα κε λα λο μα μι να νε ρα ρι τα βο",
}
ENDINGS = {"latin": ("n", "lia"), "cyrillic": ("н", "лия"), "greek": ("ς", "λια")}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def check_sum(digits: Column) -> Column:
    """Luhn sum modulo 10: zero for a valid card number."""
    each = F.transform(F.reverse(F.split(digits, "")), lambda d, i: F.when(
        i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10


def _kind(raw: Column) -> Column:
    """Type of a match; null if it is none after all, as a number that fails its check."""
    digits = _digits(raw)
    return (F.when(raw.contains("@"), "email").when(raw.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "address")
             .when(raw.rlike(r"^\p{L}"), "name").when(raw.rlike(r"^[+(]|^\d{3}[.-]\d{3}[.-]\d{4}$"), "phone")
             .when((F.length(digits) >= 13) & (check_sum(digits) == 0), "card"))


def _parts(raw: Column) -> Column:
    """(kind, text) of the parts that are replaced on their own: the words of a name, or the whole match.

    A capitalised word without a title is a "mention", whose kind depends on the names in its text.
    """
    words = F.split(raw, " ")
    given = F.when(raw.rlike(rf"^(?:{FEMALE})\b"), "given female").otherwise("given male")
    name = F.transform(words, lambda w, i: F.struct(
        F.when(F.size(words) == 1, "mention").when(i == 0, F.lit(None)).when(i == F.size(words) - 1, "family").otherwise(given).alias("kind"), w.alias("raw")))
    kind = _kind(raw)
    return F.when(kind == "name", name).otherwise(F.array(F.struct(kind.alias("kind"), raw.alias("raw"))))


def _plain(kind: Column, raw: Column) -> Column:
    """An entity without the format of one mention."""
    return F.when(kind.isin("phone", "card"), _digits(raw)).otherwise(F.lower(raw))


def _surrogate(kind: Column, plain: Column, key: str, attempt: int) -> Column:
    """A replacement for a plain entity, drawn by a keyed hash."""
    code = F.sha2(F.concat_ws("\u0001", F.lit(key), kind, plain, F.lit(str(attempt))), 256)
    digits, letters = F.translate(code, "abcdef", "927461"), F.translate(code, "0123456789", "ghklmnprst")
    byte = lambda i: F.conv(F.substring(code, 2 * i + 1, 2), 16, 10).cast("int")
    address = F.concat_ws(".", byte(0) % 223 + 1, byte(1), byte(2), byte(3) % 254 + 1)
    own = F.greatest(F.length(plain) - 10, F.lit(0))
    phone = F.concat(F.substring(plain, F.lit(1), own), F.substring(digits, F.lit(1), F.length(plain) - own))
    body = F.concat(F.substring(plain, 1, 1), F.substring(digits, F.lit(1), F.length(plain) - 2))
    card = F.concat(body, ((10 - check_sum(F.concat(body, F.lit("0")))) % 10).cast("string"))
    local = F.transform(F.split(F.regexp_extract(plain, "^[^@]+", 0), ""), lambda c, i: F.when(
        c.rlike(r"\d"), F.substring(digits, (i % 64 + 1).cast("int"), F.lit(1))).when(
        c.rlike(r"\p{L}"), F.substring(letters, (i % 64 + 1).cast("int"), F.lit(1))).otherwise(c))
    # Names and addresses grow with each further attempt, so short ones don't run out.
    email = F.concat(F.array_join(local, ""), F.substring(letters, 1, attempt),
                     F.element_at(F.array(*map(F.lit, ("@example.com", "@example.net", "@example.org"))), byte(31) % 3 + 1))

    def name(script: str) -> Column:
        syllables = F.array(*map(F.lit, SYLLABLES[script].split()))
        picked = [F.element_at(syllables, F.conv(F.substring(code, i + 1, 1), 16, 10).cast("int") + 1)
                  for i in range(3 + attempt)]
        male, female = ENDINGS[script]
        return F.concat(*picked, F.when(kind == "given male", male).when(kind == "given female", female).otherwise(""))

    person = F.when(plain.rlike(r"\p{IsCyrillic}"), name("cyrillic")).when(
        plain.rlike(r"\p{IsGreek}"), name("greek")).otherwise(name("latin"))
    return (F.when(kind == "email", email).when(kind == "address", address).when(kind == "phone", phone)
             .when(kind == "card", card).otherwise(person))


def _formatted(kind: Column, raw: Column, plain: Column) -> Column:
    """A plain surrogate in the format of the mention that it replaces."""
    filled = F.array_join(F.transform(F.split(raw, ""), lambda c, i: F.when(c.rlike(r"\d"), F.substring(
        plain, F.length(_digits(F.substring(raw, F.lit(1), (i + 1).cast("int")))), F.lit(1))).otherwise(c)), "")
    upper = (raw == F.upper(raw)) & (F.length(raw) > 1)
    return (F.when(kind.isin("phone", "card"), filled).when(kind == "address", plain).when(upper, F.upper(plain))
             .when(kind == "email", plain).otherwise(F.initcap(plain)))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct (kind, plain), none of them used twice or equal to a real entity.

    All entities draw at once.  Where several of a kind draw the same, or one
    draws a real entity, the smallest free one keeps it and the others draw
    again.
    """
    left = entities = saved(entities.distinct(), "entities")
    done, attempt = None, 0
    while True:
        drawn = left.withColumn("surrogate", _surrogate(F.col("kind"), F.col("plain"), key, attempt))
        taken = entities.select("kind", F.col("plain").alias("surrogate"))
        if done is not None:
            taken = taken.unionByName(done.select("kind", "surrogate"))
        free = drawn.join(taken, ["kind", "surrogate"], "left_anti")
        first = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("plain"))
        given = free.withColumn("_n", first).where("_n = 1").select("kind", "plain", "surrogate")
        done = saved(given if done is None else done.unionByName(given), "surrogates")
        left = saved(left.join(done, ["kind", "plain"], "left_anti"), "entities-left")
        if left.isEmpty():
            return done
        attempt += 1


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """doc_id, text with surrogates, and entities (how many mentions were replaced).

    Finds e-mail addresses, IPv4 addresses, phone numbers, valid payment card
    numbers, names after a title, and further capitalised mentions of these
    names in the same text.  Surrogates keep the type, the digits'
    layout, letter case, script, and the gender that a title tells.  ``key``
    decides them: the same key gives the same surrogates for the same corpus.
    Null texts stay null, and all other characters stay as they are.
    """
    # Looking for addresses is the slow part, and needless in a text without an at sign.
    text = F.col("text")
    found = F.coalesce(F.when(text.contains("@"), text.rlike(PATTERN)).otherwise(text.rlike(UNMAILED)), F.lit(False))
    cut = lambda pattern: F.struct(F.split("text", pattern, -1).alias("gaps"),
                                   F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("matches"))
    held = docs.where(found).select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.when(text.rlike(TITLED), cut(PATTERN_AND_WORDS)).otherwise(cut(PATTERN)).alias("_cut")).select(
        "row", "doc_id", "_cut.gaps", "_cut.matches")
    held = saved(held, "with-entities")
    parts = (held.select("row", F.posexplode("matches").alias("at", "match"))
                 .select("row", "at", F.posexplode(_parts(F.col("match"))).alias("part", "_p"))
                 .select("row", "at", "part", "_p.kind", "_p.raw")
                 .withColumn("plain", _plain(F.col("kind"), F.col("raw"))))
    named = F.min(F.when(F.col("kind") != "mention", F.col("kind"))).over(Window.partitionBy("row", "plain"))
    parts = parts.withColumn("_named", named).withColumn(
        "kind", F.when(F.col("kind") == "mention", F.col("_named")).otherwise(F.col("kind"))).drop("_named")
    parts = saved(parts, "mentions")
    table = surrogate_table(parts.where("kind is not null").select("kind", "plain"), key)
    new = F.coalesce(_formatted(F.col("kind"), F.col("raw"), F.col("surrogate")), F.col("raw"))
    words = (parts.join(table, ["kind", "plain"], "left").select("row", "at", "part", "kind", new.alias("new"))
                  .groupBy("row", "at").agg(F.array_sort(F.collect_list(F.struct("part", "new"))).alias("new"),
                                            F.max(F.col("kind").isNotNull().cast("int")).alias("real")))
    per_text = words.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("at", F.array_join("new.new", " ").alias("new")))).alias("new"),
        F.sum("real").alias("entities"))
    rebuilt = held.join(per_text, "row").select(
        "doc_id", F.array_join(F.zip_with("gaps", "new.new", lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
        .alias("text"), "entities")
    return docs.where(~found).select("doc_id", "text", F.lit(0).cast("long").alias("entities")).unionByName(rebuilt)
