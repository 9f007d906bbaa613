"""Personal data replaced by keyed surrogates of the same kind.

Mail addresses, IPv4 and IPv6 addresses, card, phone and account numbers, secret tokens, private keys and
names after a title or words such as "my name is" are found by one regular expression. Tokens and keys may have any length. Each distinct value of
the whole corpus gets one surrogate, made from a keyed hash: letters replace
letters of the same case, digits replace digits, separators stay, card numbers
keep whether their check digit holds, names keep their script and gender. The
same number in two formats, or a name with and without its first name, stays
recognisably the same; phone numbers are told apart by their last nine digits and keep those before them.
A name so found is replaced wherever else it stands in the document as a whole word with a capital,
but for the name of a month in a date.

A table of all values holds the surrogates apart: where two values would get
one surrogate, or a surrogate equals a value of the corpus, all but one are
drawn again, longer after some draws, until none are left.

Null and empty texts and texts without personal data stay as they are, and so
does every other column, whatever its name, but a column of text lengths, which
``fit_length`` may name. Repeated rows and null ids are treated like any others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframe.plans.workspace import job_dir

_FEMALE = "Mrs|Ms|Miss|Mme|Mlle|Madame|Frau|Señora|Sra|Signora|Госпожа|госпожа|Κυρία|κυρία"
_MALE = "Mr|Monsieur|Herr|Herrn|Señor|Sr|Signor|Господин|господин|Κύριος|κύριος"
_TITLE = rf"(?:{_FEMALE}|{_MALE}|Dr|Prof)\.?(?: (?:Dr|Prof)\b\.?)*+"
# What people say before their own name.
_CUE = (r"[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]on nom est|[Mm]e llamo|[Mm]i nombre es"
        r"|[Mm]i chiamo|[Мм]еня зовут|[Μμ]ε λένε")
_LEAD = rf"(?:{_TITLE}|{_CUE})"
_NAME = r"\p{Lu}(?:(?!['’]s(?!\p{L}))['’-]?\p{L}){1,40}"  # without the 's of a possessive
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
_KINDS = {
    "mail": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9])",
    "key": r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:[^-]++|-(?!----))++-----END [A-Z ]{0,30}PRIVATE KEY-----",
    "secret": r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+|AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}+|github_pat_[A-Za-z0-9_]{22,}+"
              r"|sk-[A-Za-z0-9_-]{20,}+|xox[abprs]-[A-Za-z0-9-]{10,}+|eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{4,}+\.[A-Za-z0-9_-]{4,}+)"
              r"(?![A-Za-z0-9])",
    # Eight groups, or fewer around a double colon; names in code such as Face::add have no digit and one group a side.
    "ip6": rf"(?<![0-9A-Za-z])(?=[0-9A-Fa-f]+:[0-9A-Fa-f]|[A-Fa-f:]*[0-9])[0-9A-Fa-f]{{4}}(?:(?::{_HEX}){{7}}"
           rf"|(?::{_HEX}){{0,6}}::(?:{_HEX}(?::{_HEX}){{0,5}}(?:(?:\.\d{{1,3}}){{3}})?)?)(?![0-9A-Za-z]|:[0-9A-Fa-f])",
    "ip": rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9]|\.[0-9])",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "card": r"(?<![0-9A-Za-z])\d(?:[ -]?\d){12,18}(?![0-9A-Za-z])",
    # Phone numbers that end in groups of two digits, and national ones in one piece.
    "pairs": r"(?<![0-9A-Za-z])(?:(?:\+|00)\d{1,3}[ .-]?(?:\(0\)[ .-]?)?\d{1,3}(?:[ .-]\d{2,3}){3,4}|0\d(?:[ .-]\d{2}){4}"
             r"|0\d{2,4}(?:[ .-]\d{2}){3,4}|0\d{1,2}[ .-]\d{3}(?:[ .-]\d{2}){2}|[6-9]\d{2}(?:[ .-]\d{2}){3}"
             r"|[89]\d[ .-]\d{3}(?:[ .-]\d{2}){2}|0\d{8,10}|[67]\d{8})(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?![0-9A-Za-z])"
             r"|(?<![0-9A-Za-z])\+\d{9,14}(?![0-9A-Za-z])|(?<![0-9A-Za-z])\d{3}-\d{2}-\d{4}(?![0-9A-Za-z])",
    "person": rf"(?<!\p{{L}}){_LEAD} {_NAME}(?: {_NAME})?",
}
_ANY = "|".join(_KINDS.values())
_NUMBERED = "|".join(v for k, v in _KINDS.items() if k != "person")
# Holds in every text that _NUMBERED matches, and is quickly seen.
_HINT = r"[0-9@]|AKIA|gh[pousr]_|github_pat_|PRIVATE KEY|sk-|xox[abprs]-|eyJ|[a-f]{32}|[A-F]{32}|[A-Fa-f]:[A-Fa-f:]"
# Months that are also names, and what stands before them in a date.
_MONTH = r"(?:April|August|Avril|Juin|Julio|June|Mai|March|May|Mayo|Juni|Juli)\b"
_DATE_AHEAD = r"\b(?:[Ii]n|[Oo]f|[Ss]ince|[Uu]ntil|[Bb]y|[Ll]ast|[Nn]ext|[Tt]his|[Ee]arly|[Ll]ate|[Ii]m|[Ee]n|[Dd]e|[0-9]{1,2}\.?) "
_PART = "struct<kind: string, value: string, same: string>"

PHONE_DIGITS = 9  # what a number has in common with and without its country's code

_LETTERS = {"lower": "abdeghiklmnoprst", "hex": "abcdefabcdefabcd"}
_SYLLABLES = {
    "latin": "ba be da do fe ga ka la li ma mo na ra ro sa te".split(),
    "cyrillic": "ба бе да до ве га ка ла ли ма мо на ра ро са те".split(),
    "greek": "βα βε δα δο φε γα κα λα λι μα μο να ρα ρο σα τε".split(),
}
_ENDINGS = {
    "latin": {"female": "lina", "male": "ldo", "family": "nner", "given": "lin"},
    "cyrillic": {"female": "лина", "male": "слав", "family": "ненко", "given": "лин"},
    "greek": {"female": "λίνα", "male": "νδρος", "family": "κου", "given": "λιν"},
}


def _parts(match: Column) -> Column:
    """A match as parts: those with a kind are replaced, the others stay."""
    def part(kind: Column | str | None, value: Column, same: Column) -> Column:
        kind = F.lit(kind) if not isinstance(kind, Column) else kind
        return F.struct(kind.cast("string").alias("kind"), value.alias("value"), same.alias("same"))

    bare = lambda c: F.lower(F.regexp_replace(c, r"[^\p{L}\p{N}]", ""))
    title = F.regexp_extract(match, rf"^{_LEAD} ", 0)
    given = F.when(title.rlike(rf"^(?:{_FEMALE})\b"), "female").when(title.rlike(rf"^(?:{_MALE})\b"), "male") \
        .otherwise("given")
    names = F.split(F.substring(match, F.length(title) + 1, F.length(match)), " ")
    family = F.element_at(names, -1)
    last = part("family", family, F.lower(family))
    first = F.element_at(names, 1)
    person = F.when(F.size(names) == 2, F.array(
        part(None, title, F.lit("")), part(given, first, F.lower(first)), part(None, F.lit(" "), F.lit("")), last)) \
        .otherwise(F.array(part(None, title, F.lit("")), part(
            F.when(title.rlike(rf"^(?:{_CUE}) "), "given").otherwise("family"), family, F.lower(family))))
    one = lambda kind, same: F.array(part(kind, match, same))
    edge = r"-----(?:BEGIN|END)[^-]*-----"
    body = F.regexp_replace(match, edge, "")
    block = F.array(part(None, F.regexp_extract(match, f"^{edge}", 0), F.lit("")), part("secret", body, body),
                    part(None, F.regexp_extract(match, f"{edge}$", 0), F.lit("")))
    found = F.when(title != "", person).when(match.startswith("-----BEGIN"), block)
    for kind in ("mail", "secret", "ip6", "ip", "account", "card"):
        same = F.lower(match) if kind in ("mail", "ip6", "ip") else match if kind == "secret" else bare(match)
        found = found.when(match.rlike(f"^(?:{_KINDS[kind]})$"), one(kind, same))
    return found.otherwise(one("phone", F.right(bare(match), F.lit(PHONE_DIGITS)))).cast(f"array<{_PART}>")


def _with(value: Column, use) -> Column:
    """``use(value)``, the value being computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _mentions(parts: Column) -> Column:
    """``parts`` with the names among them also found in the text between."""
    names = F.array_distinct(F.transform(
        F.filter(parts, lambda p: p["kind"].isin("family", "female", "male", "given")),
        lambda p: F.struct(p["same"].alias("same"), p["kind"].alias("kind"))))
    none = F.array().cast(f"array<{_PART}>")

    def spread(known: Column, any_name: Column) -> Column:
        def mention(m: Column) -> Column:
            # A name that is both is taken as a family name, the first of the kinds.
            kind = F.array_min(F.filter(known, lambda n: n["same"] == F.lower(m)))["kind"]
            return F.struct(kind.alias("kind"), m.alias("value"), F.lower(m).alias("same"))

        def cut(text: Column) -> Column:
            gap = lambda g: F.struct(F.lit(None).cast("string").alias("kind"), g.alias("value"), F.lit("").alias("same"))
            return _with(F.regexp_extract_all(text, any_name, F.lit(0)), lambda found: F.flatten(F.transform(
                F.split(text, any_name, -1),
                lambda g, i: F.concat(F.array(gap(g)), F.when(i < F.size(found), F.array(mention(F.get(found, i)))).otherwise(none)))))

        return F.flatten(F.transform(parts, lambda p: F.when(p["kind"].isNull(), cut(p["value"])).otherwise(F.array(p))))

    # In falling order a longer name comes before its own beginning.
    dated = rf"(?!{_MONTH} [0-9])(?:(?!{_MONTH})|(?<!{_DATE_AHEAD}))"
    pattern = lambda known: F.concat(F.lit(rf"(?<!\p{{L}})(?=\p{{Lu}}){dated}(?iu:"), F.array_join(F.sort_array(known["same"], False), "|"),
                                     F.lit(r")(?!\p{L})"))
    return F.when(F.size(names) > 0, _with(names, lambda known: _with(pattern(known), lambda p: spread(known, p)))) \
        .otherwise(parts)


def _stream(key: str, *seed: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *seed), 512)


def _surrogate(key: str, kind: Column, value: Column, same: Column, draw: Column) -> Column:
    """The replacement of a value; ``same`` is what its different spellings have in common."""
    seeds = _stream(key, kind, same, draw.cast("string"))
    hexes = value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$") & (kind == "secret")

    def swap(text: Column, seed: Column, last: int | None = None) -> Column:
        """Each letter and digit replaced by its like. With ``last``, places are counted from the right and
        without separators, so that all formats of a number agree, and only so many are replaced."""
        digits = F.translate(seed, "abcdef", "274915")
        letters = F.when(hexes, F.translate(seed, "0123456789abcdef", _LETTERS["hex"])) \
            .otherwise(F.translate(seed, "0123456789abcdef", _LETTERS["lower"]))

        def other(c: Column, i: Column) -> Column:
            place = i if last is None else F.length(F.regexp_replace(F.substring(text, i + 2, F.length(text)), "[^0-9A-Za-z]", ""))
            at = place % 128 + 1
            new = F.when(c.rlike("[0-9]"), F.substring(digits, at, F.lit(1))) \
                .when(c.rlike("[a-z]"), F.substring(letters, at, F.lit(1))) \
                .when(c.rlike("[A-Z]"), F.upper(F.substring(letters, at, F.lit(1)))).otherwise(c)
            return new if last is None else F.when(place >= last, c).otherwise(new)

        return F.array_join(F.transform(F.split(text, ""), other), "")

    more = F.repeat(F.lit("7"), F.floor(draw / 8).cast("int"))  # after many draws a surrogate grows
    user, host = F.substring_index(value, "@", 1), F.regexp_replace(value, r"^.*@|\.[A-Za-z]+$", "")
    mail = F.concat(swap(user, seeds), more, F.lit("@"), swap(host, _stream(key, F.lit("host"), F.lower(host))),
                    F.lit(".example"))
    byte = lambda i: F.conv(F.substring(seeds, i, 2), 16, 10).cast("int")
    # 240.0.0.0 and above is assigned to nobody.
    ip = F.concat_ws(".", *[c.cast("string") for c in (240 + byte(1) % 15, byte(3), byte(5), byte(7))])
    # 2001:db8::/32 is kept for examples.
    ip6 = F.concat_ws(":", F.lit("2001"), F.lit("db8"), *[F.substring(seeds, i, 4) for i in range(1, 25, 4)])
    number = swap(value, seeds, 99)
    plain = lambda c: F.regexp_replace(c, "[^0-9]", "")
    head = F.substring(number, F.lit(1), F.length(number) - 1)
    card = F.concat(head, F.get(F.filter(
        F.array(*[F.lit(str(d)) for d in range(10)]),
        lambda d: F.call_function("luhn_check", F.concat(plain(head), d)) == F.call_function("luhn_check", plain(value))), F.lit(0)), more)

    def name(script: str) -> Column:
        syllables = F.array(*map(F.lit, _SYLLABLES[script]))
        body = F.array_join(F.transform(F.sequence(F.lit(1), 3 + F.floor(draw / 4).cast("int")), lambda i: F.get(
            syllables, F.conv(F.substring(seeds, i % 128 + 1, F.lit(1)), 16, 10).cast("int"))), "")
        ending = F.lit(_ENDINGS[script]["family"])
        for k in ("female", "male", "given"):
            ending = F.when(kind == k, _ENDINGS[script][k]).otherwise(ending)
        whole = F.concat(body, ending)
        return F.when((F.upper(value) == value) & (F.length(value) > 1), F.upper(whole)).otherwise(F.initcap(whole))

    named = F.when(value.rlike(r"\p{IsCyrillic}"), name("cyrillic")).when(value.rlike(r"\p{IsGreek}"), name("greek")) \
        .otherwise(name("latin"))
    return (F.when(kind == "mail", mail).when(kind == "ip", ip).when(kind == "ip6", ip6).when(kind == "card", card)
            .when(kind == "phone", F.concat(swap(value, seeds, PHONE_DIGITS), more))
            .when(kind == "secret", F.concat(swap(value, seeds), more))
            .when(kind == "account", F.concat(number, more)).otherwise(named))


def _draws(values: DataFrame, key: str, out: str) -> DataFrame:
    """kind, same and draw, so that no two values of a kind have one surrogate."""
    spark = values.sparkSession
    # Few values, but each takes long to draw for: they are dealt out to all tasks.
    values.repartition(4 * spark.sparkContext.defaultParallelism, "kind", "same").write.parquet(f"{out}/values")
    real = spark.read.parquet(f"{out}/values")
    waiting, held, draw = real, None, 0
    while True:
        made = _surrogate(key, F.col("kind"), F.col("same"), F.col("same"), F.lit(draw))
        tried = waiting.select("kind", "same", F.lower(made).alias("made"))
        free = tried.groupBy("kind", "made").agg(F.min("same").alias("same"))
        free = free.join(real.select("kind", F.lower("same").alias("made")), ["kind", "made"], "left_anti")
        if held is not None:
            free = free.join(held.select("kind", "made"), ["kind", "made"], "left_anti")
        free.withColumn("draw", F.lit(draw)).write.parquet(f"{out}/held/round={draw}")
        held = spark.read.parquet(f"{out}/held")
        waiting = real.join(held.select("kind", "same"), ["kind", "same"], "left_anti")
        if waiting.isEmpty():
            return held.select("kind", "same", "draw")
        draw += 1


def replace_personal_data(docs: DataFrame, key: str, fit_length: str | None = None) -> DataFrame:
    """``docs`` with surrogates in ``text``; ``key`` is a secret, and the same key gives the same surrogates."""
    spark = docs.sparkSession
    out = job_dir(spark, "surrogates")
    text = F.col("text")
    touched = F.coalesce(text.rlike(_HINT) & text.rlike(_NUMBERED) | text.rlike(_KINDS["person"]), F.lit(False))
    found = F.regexp_extract_all("text", F.lit(f"(?:{_ANY})"), F.lit(0))
    gap = lambda c: F.array(F.struct(F.lit(None).cast("string").alias("kind"), c.alias("value"), F.lit("").alias("same")))

    (docs.filter(touched)
     .select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.split("text", _ANY, -1).alias("gaps"),
             found.alias("found"))
     .select("doc", F.flatten(F.transform("gaps", lambda g, i: F.concat(
         gap(g), F.when(i < F.size("found"), _parts(F.get("found", i))).otherwise(F.array().cast(f"array<{_PART}>")))))
         .alias("parts"))
     .withColumn("parts", _mentions(F.col("parts")))
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{out}/touched"))
    rows = spark.read.parquet(f"{out}/touched")
    parts = rows.select("row", F.posexplode("parts").alias("at", "part")).select("row", "at", "part.*")
    draws = _draws(parts.filter("kind IS NOT NULL").select("kind", "same").distinct(), key, out)

    # Dealt out again, for the join leaves its few rows in a few tasks and each takes long.
    new = parts.filter("kind IS NOT NULL").join(draws, ["kind", "same"]).repartition(4 * spark.sparkContext.defaultParallelism, "row", "at").select(
        "row", "at", _surrogate(key, F.col("kind"), F.col("value"), F.col("same"), F.col("draw")).alias("value"))
    texts = (parts.filter("kind IS NULL").select("row", "at", "value").unionByName(new).groupBy("row")
             .agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts"))
             .select("row", F.array_join(F.transform("parts", lambda p: p["value"]), "").alias("new text")))
    changed = rows.select("row", "doc").join(texts, "row").select("doc.*", "new text")
    changed = changed.withColumn("text", F.col("new text")).drop("new text")
    if fit_length:
        changed = changed.withColumn(fit_length, F.length("text").cast(docs.schema[fit_length].dataType))
    return docs.filter(~touched).unionByName(changed)
