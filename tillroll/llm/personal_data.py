"""Personal data replaced by keyed, consistent surrogates.

E-mail addresses, phone, card and account numbers, IP addresses, access tokens
and titled names are found in each text and replaced by invented ones of the
same type and format. The words of a titled name are also replaced where the
same text has them without the title. A surrogate depends on a secret key and on the entity's
canonical form only, so every mention of an entity, however it is spaced or
capitalised, gets the same surrogate in all texts. Names keep their title, and
their parts are replaced by names of the same gender and script; an initial
becomes another initial. A name that is also a common word, like Will, stays where it stands alone.

Different entities stay different: surrogates are compared with each other and
with all real entities, and those that clash are drawn anew.

All work is done by SQL functions. Texts without personal data pass straight
through; only the others are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import staged

#: Title, gender. A stop may follow; those in the second table need it.
TITLES = {
    "Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Herr": "m", "Frau": "f", "Monsieur": "m", "Madame": "f",
    "Señor": "m", "Señora": "f", "Господин": "m", "Госпожа": "f", "Κύριος": "m", "Κυρία": "f",
}
STOPPED_TITLES = {"Sr": "m", "Sra": "f", "Mme": "f", "Dr": "n", "Prof": "n"}

_ONE_TITLE = r"(?:(?:" + "|".join(TITLES) + r")\.?|(?:" + "|".join(STOPPED_TITLES) + r")\.)"
_TITLE = rf"{_ONE_TITLE}(?: {_ONE_TITLE})*"
#: Capitalised words, also with an inner capital, hyphen or apostrophe; initials; and what may stand before a family name.
_NAME_WORD = r"\p{Lu}(?:[\p{L}\p{M}]+(?:['’-]\p{Lu}[\p{L}\p{M}]+)*|(?:['’-]\p{Lu}[\p{L}\p{M}]+)+)"
_INITIAL = r"\p{Lu}\."
_PARTICLES = "(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|bin|ibn|al|el) "
_NAME = rf"(?:{_INITIAL} )*{_NAME_WORD}(?: (?:{_INITIAL} |{_PARTICLES}){{0,3}}{_NAME_WORD}){{0,3}}"
#: Names that are also common words at the start of a sentence.
COMMON_WORDS = (
    "Abbey Angel April Art August Baker Banks Bell Best Bill Bird Bishop Black Brook Brown Bush Butler Carpenter Christian Church Cook Cross Day Dawn "
    "Dean Drew Earl Faith Field Fisher Forest Fox Frank Frost Gold Grace Grant Gray Green Hall Hill Hope Hunter Iris Jack Joy June King Knight Lake "
    "Lane Law Lily Little Long Love Major Mark Marsh Mason May Miller Moon Moore Noble Page Park Parker Pat Penny Pope Potter Price Rich Ridge Rob "
    "Rose Ruby Sharp Shepherd Short Smart Smith Snow Stone Storm Strong Summer Sue Sunny Swift Taylor Victor Violet Wade Walker Ward Waters West White "
    "Will Winter Wise Wood Woods Young"
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_GROUP = r"[0-9A-Fa-f]{1,4}"
#: Phone numbers without a country code: three, three and four digits, or a leading zero.
_NATIONAL = (
    r"(?<!\d[ .-])(?:(?:1[ .-])?(?:\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4}|\d{3} \d{3} \d{4})"
    r"|0[1-9](?:[ .]\d{2}){4}|0[1-9]\d{1,3}[ /-]\d{3,4}[ -]?\d{3,4})(?![ .-]?\d)"
)
#: How the access tokens of common services start, and what follows.
_TOKENS = (
    r"(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[opusr]_[A-Za-z0-9]{36,255}|github_pat_[A-Za-z0-9_]{22,255}|glpat-[A-Za-z0-9_-]{20,255}"
    r"|xox[a-z]-[A-Za-z0-9-]{10,255}|[rs]k_(?:live|test)_[A-Za-z0-9]{16,255}|sk-(?=[A-Za-z_-]*\d)[A-Za-z0-9_-]{20,255}"
    r"|AIza[A-Za-z0-9_-]{35}|eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+)(?![A-Za-z0-9_])"
)
_TOKEN_STARTS = "^(?:akia|asia|gh[opusr]|githubpat|glpat|xox[a-z]|[rs]k(?:live|test)|sk|aiza|eyj)"
#: Each kind's pattern, tried in this order where no ASCII letter or digit precedes.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63})+",
    "ip": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    # Global, local and multicast addresses, in full or with :: for zeros.
    "ip6": rf"(?:[23][0-9A-Fa-f]{{3}}|[Ff][C-Fc-f][0-9A-Fa-f]{{2}})(?:(?::{_GROUP}){{7}}|(?::{_GROUP}){{0,6}}::(?:{_GROUP}(?::{_GROUP}){{0,5}})?)(?![:A-Za-z0-9])",
    "token": _TOKENS,
    "secret": r"[0-9A-Fa-f]{32,128}(?![A-Za-z0-9])",
    "phone": r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?|\(\d{3}\)[ .-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|" + _NATIONAL,
    "card": r"\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?!\d)",
    "account": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "number": r"\d{3}-\d{2}-\d{4}(?!\d)",
    "name": rf"{_TITLE} {_NAME}",
}
ANY_ENTITY = r"(?<![A-Za-z0-9])(?:" + "|".join(PATTERNS.values()) + ")"

#: Syllables that invented names are made of, one for each hexadecimal digit.
SYLLABLES = {
    "latin": "ba de fi go ka le mi no pa re si to va we li ro",
    "cyrillic": "ба де фи го ка ле ми но па ре си то ва ве ли ро",
    "greek": "βα δε φι γο κα λε μι νο πα ρε σι το ζα ξε λι ρο",
}
#: Endings of given names for women, men and unstated, then of family names.
ENDINGS = {
    "latin": {"f": "na", "m": "n", "n": "l", "family": "rt"},
    "cyrillic": {"f": "на", "m": "н", "n": "л", "family": "рт"},
    "greek": {"f": "να", "m": "ς", "n": "λ", "family": "ρης"},
}


def _kind(raw: Column) -> Column:
    """Which pattern an entity matched."""
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(F.regexp_like(raw, F.lit(f"^(?:{pattern})$")), F.lit(name)).otherwise(kind)
    return kind


def _name_words(raw: Column) -> Column:
    return F.split(F.regexp_replace(raw, rf"^{_TITLE} ", ""), " ")


def _parts(raw: Column, kind: Column) -> Column:
    """Kind, canonical form and spelling of what is replaced in an entity: each word of a name, or the whole."""
    given = {"f": [], "m": [], "n": []}
    for title, gender in (TITLES | STOPPED_TITLES).items():
        given[gender].append(title)
    title = F.regexp_extract(raw, r"^([\p{L}]+)", 1)
    gender = F.when(title.isin(given["f"]), "f").when(title.isin(given["m"]), "m").otherwise("n")
    words = _name_words(raw)
    script = lambda w: F.when(F.regexp_like(w, F.lit(r"^\p{IsCyrillic}")), "cyrillic").when(F.regexp_like(w, F.lit(r"^\p{IsGreek}")), "greek").otherwise("latin")
    part = lambda kind, canonical, word: F.struct(kind.alias("kind"), canonical.alias("canonical"), word.alias("word"))

    def name(word: Column, i: Column) -> Column:
        role = F.when(i == F.size(words) - 1, "family").otherwise(gender)
        return part(F.when(F.regexp_like(word, F.lit(r"^\p{Lu}")), F.concat_ws(":", role, script(word))).otherwise("particle"), F.lower(word), word)

    plain = F.when(kind.isin("email", "ip", "ip6"), F.lower(raw)).otherwise(F.lower(F.regexp_replace(raw, r"[^\p{L}\p{N}]", "")))
    return F.when(kind == "name", F.transform(words, name)).otherwise(F.array(part(kind, plain, raw)))


def _surrogate(key: str, attempt: int) -> Column:
    """A candidate surrogate, in canonical form, for the row's ``kind`` and ``canonical``."""
    kind, canonical = F.col("kind"), F.col("canonical")
    # Where a format has too few surrogates, later ones are longer.
    template = F.concat(canonical, F.lit("0" * max(0, attempt - 7)))
    stream = F.sha2(F.concat_ws("\n", F.lit(key), kind, canonical, F.lit(str(attempt))), 256)
    digits = F.translate(stream, "abcdef", "123456")
    letters = F.when(kind == "secret", F.translate(stream, "0123456789", "abcdefabcd")).otherwise(F.translate(stream, "0123456789abcdef", "ghjkmnpqrstvwxyz"))
    at = lambda text, i: F.substring(text, (i - 1) % 64 + 1, F.lit(1))

    def redrawn(text: Column, kept: Column) -> Column:
        def one(i: Column) -> Column:
            char = F.substring(text, i, F.lit(1))
            drawn = F.when(F.regexp_like(char, F.lit(r"\d")), at(digits, i)).when(F.regexp_like(char, F.lit(r"\p{L}")), at(letters, i))
            return F.when(i <= kept, char).otherwise(F.coalesce(drawn, char))

        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), one), "")

    number = lambda at: F.conv(F.substring(stream, at, 2), 16, 10)
    network = F.lit("10") if attempt < 4 else (number(7).cast("int") % 200 + 11).cast("string")
    local = F.concat(redrawn(F.substring_index(canonical, "@", 1), F.lit(0)), F.substring(letters, 40, 2 * attempt))

    def name(script: str) -> Column:
        syllables = F.split(F.lit(SYLLABLES[script]), " ")
        pick = lambda i: syllables[F.conv(F.substring(stream, i, 1), 16, 10).cast("int")]
        ending = F.create_map(*(F.lit(x) for pair in ENDINGS[script].items() for x in pair))[F.substring_index(kind, ":", 1)]
        return F.concat(*(pick(i + 1) for i in range(3 + attempt)), ending)

    kept = F.when(kind == "phone", F.greatest(F.length(canonical) - 10, F.lit(1))).when(kind == "account", 2).when(kind == "card", 1)
    kept = kept.when(kind == "token", F.length(F.regexp_extract(canonical, _TOKEN_STARTS, 0))).otherwise(0)
    return (
        F.when(kind == "email", F.concat(local, F.lit("@example.com")))
        .when(kind == "ip", F.concat_ws(".", network, number(1), number(3), number(5)))
        .when(kind == "ip6", F.concat_ws(":", F.lit("2001"), F.lit("db8"), *(F.substring(stream, 4 * i + 1, 4) for i in range(6))))
        .when(F.endswith(kind, F.lit(":latin")), name("latin"))
        .when(F.endswith(kind, F.lit(":cyrillic")), name("cyrillic"))
        .when(F.endswith(kind, F.lit(":greek")), name("greek"))
        .otherwise(redrawn(template, kept))
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, canonical, surrogate) for distinct (kind, canonical) rows.

    No two entities of a kind share a surrogate, and none equals a real entity.
    Surrogates that clash are drawn anew, after some attempts with more characters, so
    that there are always enough.
    """
    entities = staged(entities, "entities")
    real = entities.select("kind", F.col("canonical").alias("surrogate"))
    pending, assigned, attempt = entities, [], 0
    while attempt == 0 or not pending.isEmpty():
        drawn = pending.withColumn("surrogate", _surrogate(key, attempt))
        free = reduce(lambda df, taken: df.join(taken, ["kind", "surrogate"], "left_anti"), [real, *(a.select("kind", "surrogate") for a in assigned)], drawn)
        first = free.groupBy("kind", "surrogate").agg(F.min("canonical").alias("canonical"))
        assigned.append(staged(first.select("kind", "canonical", "surrogate"), "surrogates"))
        pending = pending.join(assigned[-1], ["kind", "canonical"], "left_anti")
        attempt += 1
    return reduce(DataFrame.union, assigned)


def _written(raw: Column, kind: Column, surrogates: Column) -> Column:
    """Surrogates in the spacing, punctuation and capitals of the text they replace."""
    name = F.concat_ws(" ", F.regexp_extract(raw, rf"^({_TITLE}) ", 1), F.array_join(surrogates, " "))
    surrogate = surrogates[0]

    def one(i: Column) -> Column:
        char = F.substring(raw, i, F.lit(1))
        before = F.length(F.regexp_replace(F.substring(raw, F.lit(1), i), r"[^\p{L}\p{N}]", ""))
        drawn = F.substring(surrogate, before, F.lit(1))
        drawn = F.when(char == F.lower(char), drawn).otherwise(F.upper(drawn))
        return F.when(F.regexp_like(char, F.lit(r"[\p{L}\p{N}]")), drawn).otherwise(char)

    drawn_length = F.length(F.regexp_replace(raw, r"[^\p{L}\p{N}]", ""))
    spaced = F.concat(F.array_join(F.transform(F.sequence(F.lit(1), F.length(raw)), one), ""), F.substring(surrogate, drawn_length + 1, F.length(surrogate)))
    whole = F.when(raw == F.upper(raw), F.upper(surrogate)).otherwise(surrogate)
    return F.when(kind == "name", name).when(kind.isin("email", "ip", "ip6"), whole).otherwise(spaced)


def _spelled(part: Column) -> Column:
    """A word of a name with the capital, or the stop of an initial, that it has in the text."""
    new = F.initcap(part["surrogate"])
    return F.when(part["kind"] == "particle", part["word"]).when(F.endswith(part["word"], F.lit(".")), F.concat(F.substring(new, 1, 1), F.lit("."))).otherwise(new)


def _with_names(found: Column) -> Column:
    """The pattern for a text with these entities: any entity, or a word of its titled names."""
    titled = F.filter(found, lambda raw: F.regexp_like(raw, F.lit(rf"^{_TITLE} \p{{Lu}}")))
    common = F.split(F.lit(COMMON_WORDS), " ")
    words = F.filter(F.flatten(F.transform(titled, _name_words)), lambda w: F.regexp_like(w, F.lit(rf"^{_NAME_WORD}$")) & ~F.array_contains(common, w))
    named = F.concat(F.lit(ANY_ENTITY + r"|(?<![\p{L}\p{N}])(?:"), F.array_join(F.array_distinct(words), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return F.when(F.size(words) > 0, named).otherwise(F.lit(ANY_ENTITY))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with surrogates in ``text``, and ``n_replaced``, how many mentions were replaced.
    Each word of a name without a title counts as one.

    All other columns, repeated rows and nulls stay as they are. A null or
    blank text has nothing to replace. The same key gives the same surrogates,
    unless other entities that clash with them come or go; keep it secret, as
    guesses about an entity can be checked with it. An empty table gives an
    empty result.
    """
    found = F.coalesce(F.regexp_extract_all("text", F.lit(ANY_ENTITY), F.lit(0)), F.array().cast("array<string>"))
    marked = documents.withColumn("_pii_found", found)
    columns = documents.columns
    clean = marked.where(F.size("_pii_found") == 0).select(*columns, F.lit(0).alias("n_replaced"))
    touched = marked.where(F.size("_pii_found") > 0).withColumn("_pii_pattern", _with_names(F.col("_pii_found")))
    touched = touched.withColumn("_pii_found", F.regexp_extract_all("text", F.col("_pii_pattern"), F.lit(0)))

    lists = staged(touched.select(F.col("_pii_found").alias("mentions")).distinct(), "mentions")
    mentions = lists.select(F.explode("mentions").alias("raw")).distinct().withColumn("kind", _kind(F.col("raw"))).where("kind is not null")
    parts = mentions.select("raw", F.col("kind").alias("type"), F.posexplode(_parts(F.col("raw"), F.col("kind"))).alias("place", "part"))
    parts = parts.select("raw", "type", "place", "part.kind", "part.canonical", "part.word")
    surrogates = assign_surrogates(parts.where("kind <> 'particle'").select("kind", "canonical").distinct(), key)
    joined = parts.join(surrogates, ["kind", "canonical"], "left").groupBy("raw", "type")
    ordered = joined.agg(F.array_sort(F.collect_list(F.struct("place", "surrogate", "kind", "word"))).alias("drawn"))
    # A word that is a given and a family name in one text counts as the family name.
    entry = lambda raw, rank, written: F.struct(raw.alias("raw"), rank.alias("rank"), written.alias("written"))
    new_words = F.when(F.col("type") == "name", F.transform("drawn", _spelled)).otherwise(F.col("drawn.surrogate"))
    whole = F.array(entry(F.col("raw"), F.lit(""), _written(F.col("raw"), F.col("type"), new_words)))
    words = F.transform("drawn", lambda x: entry(x["word"], x["kind"], _spelled(x)))
    written = ordered.select("raw", F.when(F.col("type") == "name", F.concat(whole, words)).otherwise(whole).alias("entries"))

    pairs = lists.withColumn("raw", F.explode(F.array_distinct("mentions"))).join(written, "raw")
    lookup = pairs.groupBy("mentions").agg(F.flatten(F.collect_list("entries")).alias("entries")).select("mentions", F.array_sort("entries").alias("entries"))
    first = F.filter("entries", lambda x, i: (i == 0) | (F.get("entries", i - 1)["raw"] != x["raw"]))
    lookup = lookup.select("mentions", F.map_from_entries(F.transform(first, lambda x: F.struct(x["raw"], x["written"]))).alias("_pii_written"))
    changed = touched.join(lookup.withColumnRenamed("mentions", "_pii_found"), "_pii_found")
    gaps = F.split("text", F.col("_pii_pattern"), -1)
    new = F.transform(F.col("_pii_found"), lambda raw: F.coalesce(F.col("_pii_written")[raw], raw))
    # There is one gap more than entities.
    woven = F.zip_with(gaps, new, lambda gap, entity: F.concat(gap, F.coalesce(entity, F.lit(""))))
    changed = changed.withColumn("text", F.array_join(woven, "")).select(*columns, F.size("_pii_found").alias("n_replaced"))
    return clean.union(changed)
