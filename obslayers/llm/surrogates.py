"""Personal data replaced by made-up values of the same kind.

E-mail addresses, network addresses, payment cards, phone numbers, keys, passwords and
titled names are found by pattern. Each distinct value gets one replacement, derived from a
secret key: the same value is replaced alike everywhere, so texts still tell who is who. Given
and family names are values of their own, so "Mr John Smith" and "Mr Smith" stay one person;
where a text has a titled name, its parts are replaced without a title too. Phone and card
numbers are known by their digits, so every way to write a number gets the same new digits; the
country code and a leading 0 stay. A number without "+" and without grouping counts as a phone
number only behind a word such as "call" or "Telefon". A
replacement keeps the kind (a card number passes its check digit, an address part stays
within range), the script, upper and lower case, the separators, and for names the gender
that the title shows. Two values never share a replacement, and none is a value that occurs in
the corpus: where that happens, the later value draws again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslayers.llm.columns import body, let, settle

MAX_DRAWS = 12

FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|Госпожа"
MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|Signor|Господин"
# A possessive ending is not part of the name.
# Repeated groups are possessive ("++"): others take stack for every repeat, and long texts overflow it.
_NAME = r"\p{Lu}(?:(?!['’][sS]\b)[\p{L}\p{M}'’-])++"
_WORD = rf"(?<![\p{{L}}\p{{M}}\p{{N}}]){_NAME}"
_PERSON = "^(female|male|family):"
_ROLE = "^(female|male|family|phone|card):"
# Country calling codes: those of one and two digits, else three.
_COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Words that announce a phone number, in English, German, French and Spanish.
_ANNOUNCED = (r"(?<=\b(?iu:call|phone|telephone|tel|mobile|cell|fax|text|sms|whatsapp|telefon|handy|mobil|anruf|ruf|"
              r"rufnummer|tél|téléphone|appel|portable|teléfono|móvil|celular|llam)[^\d\n]{0,20}\d{9,12})")
_PHONES = [
    # International: 8 to 15 digits in any grouping; North American numbers have 11.
    r"(?:\+|\b00)1(?:[ \u00A0\u202F.()/-]{0,3}\d){10}(?!\d)",
    r"(?:\+|\b00(?=[ ]?[1-9]))(?:[ \u00A0\u202F.()/-]{0,3}\d){8,15}(?!\d)",
    # North American.
    r"(?:\(\d{2,4}\)|\b\d{3})[ .-]?\d{3}[ .-]\d{4}\b",
    # French: five pairs.
    r"\b0[1-9](?:(?:[ \u00A0\u202F]\d{2}){4}|(?:\.\d{2}){4}|(?:-\d{2}){4})\b",
    # German and British: an area code with 0, then 5 to 8 digits.
    r"(?:\(0[1-9]\d{0,4}\)[ ]?|\b0[1-9]\d{1,4}(?:[ ][/-][ ]|[ /-]))\d(?:[ -]?\d){4,7}(?!\d)",
    # Spanish: nine digits.
    r"\b[6-9]\d{2}(?:[ -]\d{3}[ -]\d{3}|(?:[ -]\d{2}){3})\b",
    r"\b9\d[ -]\d{3}[ -]\d{2}[ -]\d{2}\b",
    # All in one: North American, German, British or French, Spanish.
    rf"\b(?:[2-9]\d{{2}}[2-9]\d{{6}}|0[1-9]\d{{8,10}}|[67]\d{{8}})\b{_ANNOUNCED}",
]
PATTERNS = {
    "email": r"[\p{L}\p{M}\p{N}._%+-]{1,64}+@[\p{L}\p{M}\p{N}-]{1,63}(?:\.[\p{L}\p{M}\p{N}-]{1,63})++",
    "secret": r"(?i:password|passwd|pwd|secret|token|api_?key)[ \t]?[=:][ \t]?[\"']?[^\s\"']{6,}",
    "access_key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "address": r"\b(?:\d{1,3}\.){3}\d{1,3}\b(?!\.\d)",
    "card": r"\b\d{4}(?:[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}|[ -]\d{6}[ -]\d{5})\b",
    "national_id": r"\b\d{3}-\d{2}-\d{4}\b",
    "phone": "|".join(_PHONES),
    "name": rf"\b(?:{FEMALE_TITLES}|{MALE_TITLES})\.?[ ]{_NAME}(?:[ ]{_NAME})?",
}
ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# A found value of digits and separators that is neither an address nor an identity number.
_NUMBER = rf"^(?!(?:{PATTERNS['address']}|{PATTERNS['national_id']})$)[+(]?\d[\d \u00A0\u202F.()/+-]*$"

# Letters that replace those of the same script; letters of any other script become Latin.
ALPHABETS = {
    "Latin": "abcdefghijklmnopqrstuvwxyz", "Cyrillic": "абвгдежзийклмнопрстуфхцчшщэюя",
    "Greek": "αβγδεζηθικλμνξοπρστυφχψω", "Han": "天地山水火木金土日月東西南北中春夏秋冬花",
    "Hiragana": "あいうえおかきくけこさしすせそ", "Katakana": "アイウエオカキクケコサシスセソ",
    "Hangul": "가나다라마바사아자차카타파하", "Arabic": "ابتثجحخدذرزسشصض", "Hebrew": "אבגדהוזחטיכלמנסעפצקרשת",
    "Devanagari": "कखगघचछजझटठडढतथदध", "Thai": "กขคงจฉชซญดตถทธนบ"}
# Given names and family name parts by script.
NAMES = {
    "latin": {"female": ["Alma", "Berta", "Clara", "Dora", "Edith", "Flora", "Greta", "Hilda"],
              "male": ["Adam", "Bruno", "Conrad", "David", "Emil", "Felix", "Gustav", "Hugo"],
              "parts": ["bar", "del", "fen", "gor", "hal", "kem", "lin", "mor", "nel", "pol",
                        "ras", "sel", "tam", "vor", "wen", "zel"]},
    "cyrillic": {"female": ["Алла", "Вера", "Дарья", "Зоя", "Инна", "Лидия", "Нина", "Ольга"],
                 "male": ["Антон", "Борис", "Глеб", "Денис", "Иван", "Лев", "Олег", "Пётр"],
                 "parts": ["бар", "вол", "гор", "дем", "жел", "кар", "лом", "мир", "нов", "пол",
                           "рос", "сел", "тур", "фом", "чер", "шан"]},
}


def may_match(text: Column) -> Column:
    """Whether a text has what every match of ``ENTITY`` needs; far cheaper than to look for matches.

    Network addresses have three numbers with points between them; all other numbers have seven
    digits or more with at most three characters between two of them.
    """
    marks = ["@", "AKIA", "ASIA", *FEMALE_TITLES.split("|"), *MALE_TITLES.split("|")]
    secrets = ["password", "passwd", "pwd", "secret", "token", "apikey", "api_key"]
    return reduce(Column.__or__, [text.contains(mark) for mark in marks]
                  + [text.rlike(r"\d(?:\D{0,3}\d){6}|\d\.\d{1,3}\.\d")]
                  + [F.lower(text).contains(word) for word in secrets])


def _drawn(seed: Column, index) -> Column:
    """Number from 0 to 65535 at a position of the value's own hexadecimal stream."""
    start = (F.lit(index) if isinstance(index, int) else index) % 31 * 4 + 1
    return F.conv(F.substring(seed, start, F.lit(4)), 16, 10).cast("int")


def _pick(choices: list[str], number: Column) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in choices]), number % len(choices) + 1)


def _same_format(value: Column, seed: Column) -> Column:
    """Digits for digits and letters for letters of the same script and case."""
    def swap(c: Column, i: Column) -> Column:
        low = F.lower(c)
        out = F.when(c.rlike(r"\p{N}"), (_drawn(seed, i) % 10).cast("string"))
        for script, letters in [*ALPHABETS.items(), ("Alphabetic", ALPHABETS["Latin"])]:
            new = F.substring(F.lit(letters), _drawn(seed, i) % len(letters) + 1, F.lit(1))
            out = out.when(c.rlike(rf"(?=\p{{L}})\p{{Is{script}}}"), F.when(c == low, new).otherwise(F.upper(new)))
        return out.otherwise(c)
    return F.array_join(F.transform(F.split(value, ""), swap), "")


def _email(value: Column, seed: Column) -> Column:
    # The domain becomes one under "example", which belongs to nobody.
    host = F.regexp_extract(value, r"@([^.]+)", 1)
    top = F.regexp_extract(value, r"\.([^.]+)$", 1)
    local = F.regexp_extract(value, r"^([^@]+)@", 1)
    return F.concat(_same_format(local, seed), F.lit("@"), _same_format(host, F.reverse(seed)),
                    F.lit(".example."), top)


def _address(value: Column, seed: Column) -> Column:
    return F.array_join(F.transform(F.split(value, r"\."), lambda _, i: (
        _drawn(seed, i) % 254 + 1).cast("string")), ".")


def _card(value: Column, seed: Column) -> Column:
    """The issuer's first digit stays; the last one is the check digit of the others."""
    mixed = F.concat(F.left(value, F.lit(1)),
                     _same_format(F.substring(value, F.lit(2), F.length(value) - 2), seed))
    digits = F.reverse(F.regexp_replace(mixed, "[^0-9]", ""))
    total = F.aggregate(F.transform(F.split(digits, ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))
        .otherwise(d.cast("int"))), F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0)))
    return F.concat(mixed, ((10 - total % 10) % 10).cast("string"))


def _name_part(value: Column, seed: Column, role: str, draw: int) -> Column:
    """A name in lower case for a part from ``name_parts``; later draws are longer, so names never run out."""
    def new(script: str) -> Column:
        names = NAMES[script]
        size = 2 * draw + (3 if role == "family" else 1)
        made = [_pick(names["parts"], _drawn(seed, i)) for i in range(1, size + 1)]
        return F.lower(F.concat(*made, *([] if role == "family" else [_pick(names[role], _drawn(seed, 0))])))
    return F.when(value.rlike(r"\p{IsCyrillic}"), new("cyrillic")).otherwise(new("latin"))


def name_parts(value: Column) -> Column:
    """The given name, if any, and the family name of a titled name: role, colon, name in lower case."""
    words = F.split(F.lower(value), " ")
    gender = F.when(value.rlike(rf"^(?:{FEMALE_TITLES})\b"), "female:").otherwise("male:")
    family = F.concat(F.lit("family:"), F.element_at(words, -1))
    return F.when(F.size(words) > 2, F.array(F.concat(gender, F.get(words, F.lit(1))), family)).otherwise(F.array(family))


def _in_case_of(old: Column, new: Column) -> Column:
    return F.when(old == F.upper(old), F.upper(new)).otherwise(F.initcap(new))


def _titled(value: Column, new: Column) -> Column:
    """A titled name with its parts replaced from the map ``new``."""
    words = F.split(value, " ")
    return F.concat_ws(" ", words[0], F.transform(
        name_parts(value), lambda part, i: _in_case_of(F.get(words, i + 1), new[part])))


def _untitled(word: Column, new: Column) -> Column:
    """The replacement of a name part that stands without a title; NULL for any other word."""
    return _in_case_of(word, F.coalesce(*[
        new[F.concat(F.lit(f"{role}:"), F.lower(word))] for role in ("male", "female", "family")]))


def number_key(value: Column) -> Column:
    """One text for all ways to write a phone or card number: role, colon, digits.

    Of a phone number these are the digits behind the country code and the leading 0.
    """
    digits = F.regexp_replace(value, "[^0-9]", "")
    inland = F.regexp_replace(F.regexp_replace(value, r"\(0\)", ""), rf"^(?:\(?\+|00)[^0-9]*{_COUNTRY}", "")
    inland = F.regexp_replace(F.regexp_replace(inland, "[^0-9]", ""), r"^0+(?=\d{6})", "")
    return F.when(value.rlike(f"^(?:{PATTERNS['card']})$"), F.concat(F.lit("card:"), digits)).otherwise(
        F.concat(F.lit("phone:"), inland))


def _with_digits(value: Column, new: Column) -> Column:
    """``value`` with its last digits replaced by those of ``new``, all separators kept."""
    old = F.regexp_replace(value, "[^0-9]", "")
    digits = F.concat(F.substring(old, F.lit(1), F.length(old) - F.length(new)), new)
    filled = F.array_join(F.zip_with(F.split(value, "[0-9]"), F.split(digits, ""), lambda gap, digit: F.concat(
        F.coalesce(gap, F.lit("")), F.coalesce(digit, F.lit("")))), "")
    return F.when(new.startswith("<"), new).otherwise(filled)


def entity_keys(value: Column) -> Column:
    """The keys under which the surrogates of a found value stand: names have one for each part."""
    return (F.when(value.rlike(f"^(?:{PATTERNS['name']})$"), name_parts(value))
            .when(value.rlike(_NUMBER), F.array(number_key(value))).otherwise(F.array(value)))


def _after(value: Column, prefix: str, seed: Column) -> Column:
    """A replacement that leaves what matches ``prefix`` at the start as it is."""
    kept = F.regexp_extract(value, f"^({prefix})", 1)
    return F.concat(kept, _same_format(F.substring(value, F.length(kept) + 1, F.length(value)), seed))


def entity_kind(value: Column) -> Column:
    """The role in a key that has one, else the first kind whose pattern the whole value matches."""
    first, *rest = PATTERNS.items()
    kind = reduce(lambda out, kp: out.when(value.rlike(f"^(?:{kp[1]})$"), kp[0]), rest,
                  F.when(value.rlike(f"^(?:{first[1]})$"), first[0])).otherwise("other")
    return F.when(value.rlike(_ROLE), F.regexp_extract(value, _ROLE, 1)).otherwise(kind)


def surrogate(kind: Column, value: Column, draw: int, key: str) -> Column:
    """The replacement of ``value`` on its ``draw``-th try under the secret ``key``."""
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, F.lit(str(draw)), F.lower(value)), 512)
    value = F.when(kind.isin("phone", "card"), F.regexp_replace(value, _ROLE, "")).otherwise(value)
    makers = {"email": _email, "address": _address, "card": _card,
              **{role: lambda v, s, role=role: _name_part(v, s, role, draw) for role in ("female", "male", "family")},
              "secret": lambda v, s: _after(v, r"[^=:]+[=:][ \t]?[\"']?", s),
              "access_key": lambda v, s: _after(v, "AKIA|ASIA", s),
              # The first digit tells which kind of number it is.
              "phone": lambda v, s: _after(v, "[0-9]", s)}
    def choose(s: Column) -> Column:
        out = F.when(F.lit(False), value)
        for name, make in makers.items():
            out = out.when(kind == name, make(value, s))
        return out.otherwise(_same_format(value, s))
    return let(seed, choose)


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """``value`` and its ``surrogate`` for every distinct ``value``, all different.

    A value whose replacement another value already has, or which itself occurs in the
    corpus, draws again; after ``MAX_DRAWS`` it gets a tag made of its digest instead.
    """
    open_ = values.distinct().withColumn("kind", entity_kind(F.col("value")))
    known = settle(open_)
    open_, done = known, None
    for draw in range(MAX_DRAWS):
        tried = settle(open_.withColumn("surrogate", surrogate(
            F.col("kind"), F.col("value"), draw, key)))
        first = tried.groupBy(F.col("surrogate").alias("s")).agg(F.min("value").alias("v"))
        free = first.join(known.select(F.regexp_replace("value", _ROLE, "").alias("s")), "s", "left_anti")
        if done is not None:
            free = free.join(done.select(F.col("surrogate").alias("s")), "s", "left_anti")
        won = tried.join(free, (F.col("surrogate") == F.col("s")) & (F.col("value") == F.col("v")), "left_semi")
        done = won if done is None else done.unionByName(won)
        open_ = tried.join(won.select("value"), "value", "left_anti").drop("surrogate")
        if open_.isEmpty():
            return done.select("value", "surrogate")
    tagged = open_.withColumn("surrogate", F.concat(F.lit("<"), "kind", F.lit("-"), F.sha2(
        F.concat_ws("\x1f", F.lit(key), "value"), 256), F.lit(">")))
    return done.unionByName(tagged).select("value", "surrogate")


def replace_personal_data(df: DataFrame, key: str, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with personal data in ``text`` replaced, and ``n_entities``, how many there were.

    A missing text stays missing, and texts without personal data stay as they are.
    """
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
                     F.xxhash64(F.col(doc), body(F.col(text))).alias("tag"))
    whole = F.col("row").getField(text)
    matches = F.regexp_extract_all(whole, F.lit(f"({ENTITY})"), F.lit(1))
    # Most texts have no personal data, and are neither searched nor shuffled. The condition stands
    # around the search, since Spark may otherwise search first and filter then.
    may = may_match(body(whole))
    keys = F.array_distinct(F.flatten(F.transform(F.when(may, matches), entity_keys)))
    found = settle(rows.select("tag", keys.alias("values"))
                   .where(F.size("values") > 0).distinct().select("tag", F.explode("values").alias("value")))
    table = surrogate_table(found.select("value"), key)
    replacements = (found.join(table, "value").groupBy("tag")
                    .agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("new"),
                         F.bool_or(F.col("value").rlike(_PERSON)).alias("named")))
    new, named = F.col("new"), F.col("named")

    def words(plain: Column) -> Column:
        return F.regexp_extract_all(plain, F.lit(f"({_WORD})"), F.lit(1))

    def without_names(plain: Column) -> Column:
        return F.array_join(F.zip_with(F.split(plain, _WORD), words(plain), lambda between, word: F.concat(
            between, F.coalesce(_untitled(word, new), word, F.lit("")))), "")

    def replaced(value: Column) -> Column:
        return (F.when(value.rlike(f"^(?:{PATTERNS['name']})$"), _titled(value, new))
                .when(value.rlike(_NUMBER), _with_digits(value, new[number_key(value)])).otherwise(new[value]))

    pieces = F.zip_with(F.split(whole, ENTITY), matches, lambda plain, value: F.concat(
        F.when(named, without_names(plain)).otherwise(plain), F.coalesce(replaced(value), F.lit(""))))
    repeats = F.when(named, F.size(F.filter(words(F.array_join(F.split(whole, ENTITY), "\n")),
                                            lambda word: _untitled(word, new).isNotNull()))).otherwise(0)
    changed = new.isNotNull()
    columns = [F.when(changed, F.array_join(pieces, "")).otherwise(whole).alias(c)
               if c == text else F.col("row").getField(c).alias(c) for c in df.columns if c != "n_entities"]
    unchanged = rows.where(~may).select(
        *[F.col("row").getField(c).alias(c) for c in df.columns if c != "n_entities"], F.lit(0).alias("n_entities"))
    return rows.where(may).join(replacements, "tag", "left").select(
        *columns, F.when(changed, F.size(matches) + repeats).otherwise(0).alias("n_entities")).union(unchanged)
