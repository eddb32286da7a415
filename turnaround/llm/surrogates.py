"""Replace personal data in texts by surrogates that keep type and format.

E-mail addresses, IP addresses, phone and card numbers, secrets and the names of
people get replacements of their own kind, drawn with a secret key:

- digits become digits and letters letters of the same case, and all punctuation
  stays, so a surrogate has the format of what it replaces;
- an IP address stays a valid one, and a card number with a right check digit gets
  one again;
- a first name becomes one of the same gender and script.

People are found by first names with a family name behind them, and by titles,
greetings, signatures and introductions. A family name that stands alone in the
same text gets the family name of that person's surrogate.

The same entity has the same surrogate throughout the corpus, so references
between texts survive. Different entities of a type have different surrogates:
those whose draws collide, with each other or with an entity that the corpus
itself holds, draw again until none do. Everything is built from SQL functions.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnaround.llm.common import join_spread, let, read, stored
from turnaround.llm.first_names import NAMES


def _any_of(words: list[str]) -> str:
    """A pattern for any of ``words`` that reads each common beginning once, so
    that a long list costs little more than a short one."""
    ends: dict[str, list[str]] = {}
    for word in sorted(set(words)):
        ends.setdefault(word[:1], []).append(word[1:])
    whole = ends.pop("", None) is not None
    found = "|".join(first + _any_of(rest) for first, rest in ends.items())
    return f"(?:{found})?" if whole and found else f"(?:{found})" if len(ends) > 1 else found


_START = r"(?=\p{Lu})(?<![\p{L}\p{N}])"
_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:\p{Lu}\p{Ll}+)?(?:-\p{Lu}\p{Ll}+)?(?!\p{L})"
_TITLES = "Mr|Mrs|Ms|Miss|Mister|Dr|Prof|Professor|Herr|Herrn|Frau|Señor|Señora|Sr|Sra|Don|Doña|Monsieur|Madame|Mme|Mlle|Господин|Госпожа"
_GREETINGS = "Dear|Hello|Hi|Hey|Hallo|Liebe|Lieber|Hola|Querido|Querida|Estimado|Estimada|Bonjour|Salut|Cher|Chère|Привет|Здравствуйте,|Уважаемый|Уважаемая"
_CLOSINGS = "[Rr]egards|[Ss]incerely|[Yy]ours|[Tt]ruly|[Ww]ishes|Best|Thanks|Cheers|Grüßen|Grüße|[Ss]aludos|[Aa]tentamente|[Cc]ordialement|[Уу]важением"
_INTRODUCTIONS = "[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Mm]e llamo|[Mm]i nombre es|[Jj]e m['’]appelle|[Мм]еня зовут"
_NOBODY = rf"(?!(?:{_TITLES}|Sir|Sirs|Madam|All|Team|Customer|Customers|Friend|Friends|Everyone|Everybody|There|World|Welt|Mundo|Reader|Readers|Colleagues|Damen|Kunde|Todos|Tous)(?!\p{{L}}))"

#: What each type looks like. Where two could begin at one place, the first wins.
PATTERNS = {
    "email": r"[\p{L}\p{N}_%+-][\p{L}\p{N}._%+-]*+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?<![\p{L}\p{N}])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{32,}+",
    "ipv6": r"(?<![\p{L}\p{N}:.])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
            r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\p{L}\p{N}:])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": r"(?<![\p{L}\p{N}])(?:"
             r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}"
             r"|(?:\+\d{1,3}[ .-]?\d|0\d)(?:[ .-]\d\d){4}"  # in pairs
             r"|(?:\+\d{1,3}[ .-]?\(?\d{1,5}\)?|\(?0\d{1,4}\)?)[ /.-]\d{5,8}"  # an area code and a number
             r"|\+\d{8,15}|(?<![.,:/=_-])(?:0\d{9,10}|1?[2-9]\d{9})(?![.,]\d)"  # without separators
             r")(?!\d)",
    # a first name counts with a family name behind it, other names by what stands around them
    "name": rf"{_START}(?:{_any_of([name for names in NAMES.values() for name in names])}(?:-\p{{Lu}}\p{{Ll}}+)?(?: \p{{Lu}}\.)? {_WORD}"
            rf"|{_NOBODY}(?:(?<=(?<!\p{{L}})(?:(?:{_TITLES})\.?|{_INTRODUCTIONS}) ){_WORD}(?: {_WORD}){{0,2}}"
            rf"|(?<=(?<!\p{{L}})(?:{_GREETINGS}) ){_WORD}(?: {_WORD}){{0,2}}(?=[,!:\n]|$)"
            rf"|(?<=(?<!\p{{L}})(?:{_CLOSINGS})[,.!]?\s?\n){_WORD}(?: {_WORD}){{0,2}}(?=[.\s]*(?:\n|$))))",
}
ANY = "|".join(PATTERNS.values())
#: A cheap necessary condition for any of them.
_HINT = rf"@|[0-9A-Fa-f]:[0-9A-Fa-f]{{0,4}}:[0-9A-Fa-f]|\d[\d.()/ -]{{6}}|(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{{32}}|{PATTERNS['name']}"
#: Types by the entity alone, without what stands around it.
_ALONE = PATTERNS | {"name": r"\p{Lu}[\p{L}'’. -]*"}


def entity_type(entity: Column) -> Column:
    return F.coalesce(*[F.when(F.regexp_like(entity, F.lit(f"^(?:{p})$")), F.lit(kind)) for kind, p in _ALONE.items()], F.lit("card"))


def _drawn(key: str, turn: Column, kind: Column, entity: Column) -> Column:
    """The surrogate that ``key`` gives an entity in a turn. Every third turn makes
    names, addresses and phone numbers longer by one character, as a corpus may hold
    all that are as short as the entity."""
    seed = F.concat_ws("\x1f", F.lit(key), kind, turn.cast("string"), F.lower(entity))
    number = lambda i: F.pmod(F.xxhash64(F.sha2(seed, 256), i), F.lit(1 << 31))
    pick = lambda chars, i: F.substring(F.lit(chars), (number(i) % len(chars) + 1).cast("int"), F.lit(1))
    digits, upper, lower = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    large, small = "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", "абвгдежзиклмнопрстуфхцчшыэюя"
    # vowels and consonants stay such in names, so that these can be read like others
    latin, cyrillic = ("aeiou", "bdfghklmnprstvz"), ("аеиоу", "бвгдзклмнпрстф")
    longer = lambda *chars: F.left(F.concat(*[pick(chars[i % len(chars)], F.lit(-2 - i)) for i in range(12)]), F.floor(turn / 3).cast("int"))
    country = F.length(F.regexp_extract(entity, r"^\+\d{1,3}", 0))  # a phone number stays in its country

    def letter(c: Column, i: Column, vowels: str, consonants: str) -> Column:
        small = F.when(F.contains(F.lit("aeiouyäöüéèáàíóúаеиоуыэюяё"), F.lower(c)), pick(vowels, i)).otherwise(pick(consonants, i))
        return F.when(c == F.lower(c), small).otherwise(F.upper(small))

    def char(c: Column, i: Column) -> Column:
        hexadecimal = (kind == "ipv6") | (kind == "secret") & F.regexp_like(entity, F.lit("^[0-9a-f]+$"))
        return (F.when(c == ":", c).when((kind == "name") & F.regexp_like(c, F.lit(r"\p{IsCyrillic}")), letter(c, i, *cyrillic))
                .when((kind == "name") & F.regexp_like(c, F.lit(r"\p{L}")), letter(c, i, *latin))
                .when((kind == "phone") & ((i < country) | (i == 0) & (c == "0")), c)
                .when(F.regexp_like(c, F.lit(r"\d")), F.when(hexadecimal, pick("0123456789abcdef", i)).when(i == 0, pick(digits[1:], i)).otherwise(pick(digits, i)))
                .when(hexadecimal, pick("0123456789abcdef", i))
                .when(F.regexp_like(c, F.lit(r"\p{IsCyrillic}")), F.when(c == F.lower(c), pick(small, i)).otherwise(pick(large, i)))
                .when(F.regexp_like(c, F.lit(r"\p{L}")), F.when(c == F.lower(c), pick(lower, i)).otherwise(pick(upper, i)))
                .otherwise(c))

    spelled = lambda text: F.array_join(F.transform(F.split(text, ""), char), "")
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (number(i) % 254 + 1).cast("string")), ".")
    first = F.substring_index(entity, " ", 1)
    named = reduce(lambda other, names: F.when(F.substring_index(first, "-", 1).isin(names), F.get(F.array(*map(F.lit, names)), (number(F.lit(-1)) % len(names)).cast("int"))).otherwise(other),
                   NAMES.values(), spelled(first))

    def checked(card: Column) -> Column:
        """``card`` with the last digit that makes its check digit right."""
        stem = F.left(card, F.length(card) - 1)
        ends = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(stem, d.cast("string")))
        return F.filter(ends, lambda c: F.call_function("luhn_check", F.regexp_replace(c, "[ -]", "")))[0]

    right = F.call_function("luhn_check", F.regexp_replace(entity, "[ -]", ""))
    ending = F.when(F.regexp_like(entity, F.lit(r"\p{IsCyrillic}$")), longer(*cyrillic)).otherwise(longer(*latin))
    whole = F.when(F.contains(entity, F.lit(" ")), F.concat(named, spelled(F.substr(entity, F.length(first) + 1)))).otherwise(spelled(entity))
    return (F.when(kind == "ip", octets)
            .when(kind == "name", F.concat(whole, ending))
            .when(kind == "phone", F.concat(spelled(entity), longer(digits)))
            .when((kind == "card") & right, let(spelled(entity), checked))
            # a top-level domain that is reserved, so that the address can't be anyone's
            .when(kind == "email", F.concat(longer(lower), spelled(F.regexp_extract(entity, r"^(.*)\.", 1)), F.lit(".example")))
            .otherwise(spelled(entity)))


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """entity, type and surrogate for the distinct values of ``entity``. Of those
    whose surrogates are equal, the least entity keeps its own."""
    settled, open_, turn = [], stored(entities.select("entity", entity_type(F.col("entity")).alias("type")), "surrogates"), 0
    known = open_.select(F.col("entity").alias("surrogate"))
    while True:
        drawn = open_.withColumn("surrogate", _drawn(key, F.lit(turn), F.col("type"), F.col("entity")))
        first = drawn.groupBy("surrogate").agg(F.min("entity").alias("_first")).join(known, "surrogate", "left_anti")
        drawn = stored(drawn.join(first, "surrogate", "left").withColumn("_won", F.coalesce(F.col("_first") == F.col("entity"), F.lit(False))), "surrogates")
        won = drawn.filter("_won").select("entity", "type", "surrogate")
        settled.append(won)
        open_, turn = drawn.filter("not _won").select("entity", "type"), turn + 1
        if open_.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        known = known.unionByName(won.select("surrogate"))


def _people(new: Column, text: Column) -> Column:
    """The last words of the full names in a text, with those of their surrogates,
    then single names. A word that the text also has in small letters is no name."""
    last = lambda name: F.substring_index(name, " ", -1)
    names = F.filter(new, lambda x: F.regexp_like(x["entity"], F.lit(f"^{_ALONE['name']}$")))
    people = F.transform(names, lambda x: F.struct((~F.contains(x["entity"], F.lit(" "))).alias("single"), last(x["entity"]).alias("word"), last(x["surrogate"]).alias("new")))
    small = lambda word: F.regexp_like(text, F.concat(F.lit(r"(?<!\p{L})"), F.lower(word), F.lit(r"(?!\p{L})")))
    return F.filter(F.array_sort(F.array_distinct(people)), lambda x: ~small(x["word"]))


def _with_mentions(piece: Column, people: Column, word: Column) -> Column:
    """``piece`` with the names of ``people`` that stand alone replaced. Each part
    between two names is followed by the surrogate of the name behind it."""
    return F.when(F.regexp_like(piece, word), let(F.struct(F.split(piece, word).alias("kept"), F.regexp_extract_all(piece, word, F.lit(0)).alias("found")), lambda x: F.array_join(
        F.transform(x["kept"], lambda part, i: F.concat(part, F.coalesce(F.get(F.filter(people, lambda p: p["word"] == F.get(x["found"], i)), F.lit(0))["new"], F.lit("")))), ""))).otherwise(piece)


def pseudonymized(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced, and ``n_replaced``, also
    in place of a column of that name.

    Texts without any, null texts and all other columns stay as they are."""
    own = [c for c in docs.columns if c != "n_replaced"]
    hint = F.coalesce(F.regexp_like("text", F.lit(_HINT)), F.lit(False))
    marked = docs.select(*own, F.when(hint, F.regexp_extract_all("text", F.lit(f"({ANY})"), F.lit(0))).alias("_found"))
    found = F.coalesce(F.size("_found"), F.lit(0)) > 0
    private = stored(marked.filter(found).withColumn("_body", F.sha2("text", 256)), "private-texts")
    texts = private.groupBy("_body").agg(F.first("_found").alias("_found"))  # copies of a text have the same entities
    places = stored(texts.select("_body", F.posexplode("_found").alias("_at", "entity")), "private-texts")
    replaced = join_spread(places, stored(surrogates(places.select("entity").distinct(), key), "surrogates"), ["entity"])
    listed = replaced.groupBy("_body").agg(F.sort_array(F.collect_list(F.struct("_at", "entity", "surrogate"))).alias("_new"))
    rows = join_spread(private, stored(listed, "surrogates"), ["_body"])
    people = rows.withColumn("_people", _people(F.col("_new"), F.col("text")))
    word = F.when(F.size("_people") > 0, F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join("_people.word", "|"), F.lit(r")(?![\p{L}\p{N}])"))).otherwise(F.lit(r"(?!)"))
    pieces = people.withColumn("_word", word).withColumn("_kept", F.split("text", f"(?:{ANY})"))
    # a single name is that of the person with this family name, if the text has one
    known = lambda x: F.coalesce(F.get(F.filter("_people", lambda p: p["word"] == x["entity"]), F.lit(0))["new"], x["surrogate"])
    # the text between the entities, each piece followed by the surrogate of the entity behind it
    joined = F.array_join(F.transform("_kept", lambda piece, i: F.concat(
        _with_mentions(piece, F.col("_people"), F.col("_word")), F.coalesce(known(F.get("_new", i)), F.lit("")))), "")
    mentions = F.aggregate("_kept", F.lit(0).cast("long"), lambda n, piece: n + F.regexp_count(piece, F.col("_word")))
    changed = pieces.withColumn("n_replaced", F.size("_new") + mentions).withColumn("text", joined)
    same = marked.filter(~found).withColumn("n_replaced", F.lit(0).cast("long"))
    return same.select(*own, "n_replaced").unionByName(changed.select(*own, "n_replaced"))


def documents_without_personal_data(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document's text with surrogates for personal data. Runs with the same
    ``key`` give the same surrogates; without one, each run draws its own."""
    return pseudonymized(read(spark, data_dir, "documents").select("doc_id", "text"), key or secrets.token_hex(32))
