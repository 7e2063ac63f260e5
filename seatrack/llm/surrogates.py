"""Personal data replaced by invented data of the same kind and form."""

from __future__ import annotations

import hmac
import re
from ipaddress import AddressValueError, IPv6Address
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatrack.llm.common import documents, pin

EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.)+[A-Za-z]{2,24}(?![A-Za-z0-9])")
ADDRESS = re.compile(r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)")
#: IPv6 addresses in any spelling; which of them are sound is checked afterwards.
ADDRESS6 = re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:]|\.\d)")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
CARD = re.compile(r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])")
PHONE = re.compile(r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})|\(\d{3}\)|\d{3}(?=[.-]))(?:[ .-]?\d{2,4}){2,4}(?!\w)")
#: National numbers: a trunk zero, or ten digits in the North American plan with or without a 1.
NATIONAL = re.compile(
    r"(?<![\w+])(?<!\w[.,/-])(?:\(?0\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}|0\d{8,10}|(?:1[ .-]?)?(?:\([2-9]\d\d\)|[2-9]\d\d)[ .-]?[2-9]\d\d[ .-]?\d{4})(?!\w|[.,/-]\d)"
)
#: Country codes of two digits; 1 and 7 have one digit, all others three.
COUNTRIES = """20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95
    98""".split()
#: Titles before a name, by the gender they give.
TITLES = {"female": "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Г-жа Госпожа Κυρία", "male": "Mr Herr Monsieur Señor Sr Г-н Господин Κύριος"}
GENDER = {title: gender for gender, titles in TITLES.items() for title in titles.split()}
TITLE = re.compile(rf"(?<!\w)({'|'.join(sorted(GENDER, key=len, reverse=True))})\.?(?= )")
WORD = r"[^\W\d_]\w*(?:(?:-|['’](?!s\b))\w+)*"
NAME = re.compile(rf" (?:[^\W\d_]\. ?)*({WORD})")
MENTION = re.compile(rf"(?<!\w){WORD}")
#: Kinds of names. One name has one surrogate, whichever of them it is found as.
ROLES = ("female", "male", "family")
#: First names that mark a full name without a title, by gender.
FIRST_NAMES = {
    "female": """Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Lisa Nancy Betty Sandra Margaret Ashley Kimberly
        Emily Donna Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Laura Sharon Cynthia Kathleen Amy Angela Shirley Anna Brenda
        Pamela Emma Nicole Helen Samantha Katherine Christine Rachel Carolyn Janet Catherine Maria Heather Diane Ruth Julie Olivia Joyce
        Virginia Victoria Kelly Lauren Christina Joan Evelyn Judith Megan Andrea Cheryl Hannah Jacqueline Martha Gloria Teresa Ann Anne Sara
        Jane Alice Julia Sophia Sophie Isabella Charlotte Amelia Lucy Claire Marie Isabelle Ingrid Ursula Petra Sabine Monika Claudia Carmen
        Lucia Elena Ana Fatima Aisha Priya Olga Irina Natalia Svetlana Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина
        Юлия Μαρία Ελένη Αικατερίνη Βασιλική Σοφία Άννα""",
    "male": """James Robert John Michael David William Richard Joseph Thomas Christopher Charles Daniel Matthew Anthony Mark Donald Steven
        Andrew Paul Joshua Kenneth Kevin Brian George Timothy Ronald Jason Edward Jeffrey Ryan Jacob Nicholas Gary Eric Jonathan Stephen
        Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander Patrick Frank Raymond Jack Dennis Jerry Tyler Aaron Jose José Adam
        Nathan Henry Zachary Douglas Peter Kyle Noah Ethan Jeremy Walter Keith Roger Terry Sean Gerald Carl Harold Arthur Lawrence Albert
        Joe Bob Bill Tom Mike Jim Steve Dave Simon Martin Hans Klaus Jürgen Wolfgang Stefan Pierre Jean Michel Luis Carlos Juan Miguel Pedro
        Antonio Marco Giovanni Mohammed Muhammad Ahmed Ali Omar Raj Ivan Sergei Dmitri Vladimir Александр Сергей Дмитрий Андрей Алексей
        Иван Михаил Владимир Николай Павел Γιώργος Γεώργιος Ιωάννης Γιάννης Κωνσταντίνος Δημήτρης Νίκος""",
}
FIRST = {name: gender for gender, names in FIRST_NAMES.items() for name in names.split()}
#: What stands before or after two capitalised words that name a person.
BEFORE = re.compile(r"(?:Dear|Dr|Prof|Professor|Doctor|Captain|named|[Cc]ontact|[Rr]egards|[Ss]incerely)[.,:]?\s$")
AFTER = re.compile(
    r",? (?:said|says|wrote|writes|called|told|asked|replied|phoned|emailed|joined|paid|signed|lives|lived|works|worked|born|aged)\b"
    r"|, \d\d?,|['’]s (?:email|phone|address|account|wife|husband|mother|father|son|daughter|brother|sister)\b"
)
#: Capitalised words that begin a sentence, a place or a body, or end one, but no person's name.
NO_NAMES = set(
    """The This That These Those Then There Here Today Yesterday Tomorrow Later When While After Before Since But And Or If In On At As So For
    From With Our Your His Her Their My New North South East West San Los Las Saint Great United City County Street Road Avenue Lane Square
    Beach River Lake Island Islands Park Valley Hills Springs Falls Bay Mountain State States University College School Hospital Church
    Bank Company Group Corporation Inc Ltd Times Post News Airport Station Council Committee Department Ministry Office""".split()
)
#: Of these, family names too where a first name stands before them that names no place itself.
FAMILY_TOO = {"Park", "Lane", "Church", "Post", "West", "North", "Hills"}
PLACES_TOO = {"Virginia", "Victoria", "Charlotte"}
CAPITALISED = re.compile(r"(?<![\w.@'’-])[A-ZÀ-ÞΆ-ΫЀ-Я][^\W\d_]+(?= [^\W\d_a-z])")

#: Syllables of invented names in each script, and the endings of female and male first names.
SYLLABLES = {
    "latin": ("ba be da do fe ga ka ke la li lo ma mi na ne no pa ra re ri ro sa se ta te ti to va ve vi", "na ra la", "n r l"),
    "cyrillic": ("ба бе да до ва ве га за ка ке ла ли ло ма ми на не но па ра ре ри ро са се та те ти то", "на ра ла", "н р л"),
    "greek": ("βα βε δα δο γα κα κε λα λι λο μα μι να νε νο πα ρα ρε ρι ρο σα σε τα τε τι το", "να ρα λα", "νος ρος λος"),
}


def _luhn(digits: str) -> int:
    """What the last digit of a card number is too large by; 0 in a sound number."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def _rest(account: str) -> int:
    """An account number's remainder by 97 with its first four characters last; 1 in a sound IBAN."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _subscriber(number: str) -> str:
    """Digits of a phone number without country code and trunk prefix, which all its spellings share."""
    digits = re.sub(r"\D", "", number)
    if number[0] == "+" or digits.startswith("00"):
        digits = digits.removeprefix("00")
        digits = digits[1 if digits[0] in "17" else 2 if digits[:2] in COUNTRIES else 3 :]
    elif len(digits) == 11 and digits[0] == "1":
        digits = digits[1:]
    return digits.lstrip("0") or digits


def _address6(written: str) -> str | None:
    """The one short spelling of an IPv6 address, or None if it is none."""
    try:
        return IPv6Address(written).compressed if len(written) > 5 and re.search(r"\d", written) else None
    except AddressValueError:
        return None


def _names(text: str, at: int, most: int) -> list[re.Match]:
    """Capitalised words from ``at`` on, past initials."""
    names = []
    while len(names) < most and (name := NAME.match(text, at)) and name[1][0].isupper() and name[1] not in GENDER:
        names.append(name)
        at = name.end()
    return names


def _persons(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Names that a title, a common first name or the words around them give away."""
    for title in TITLE.finditer(text):
        names = _names(text, title.end(), 3)
        for name in names:
            alone = name is names[-1] and not (len(names) == 1 and name[1] in FIRST)
            yield *name.span(1), "family" if alone else GENDER[title[1]], name[1].lower()
    for first in CAPITALISED.finditer(text):
        if first[0] in NO_NAMES or first[0] in GENDER or not (names := _names(text, first.end(), 2)):
            continue
        role, last = FIRST.get(first[0]), names[-1][1]
        if last in NO_NAMES and not (role and last in FAMILY_TOO and first[0] not in PLACES_TOO):
            continue
        if not role and len(names) == 1 and (AFTER.match(text, names[0].end()) or BEFORE.search(text[max(0, first.start() - 12) : first.start()])):
            role = "family"  # the gender is unknown
        if role:
            yield *first.span(), role, first[0].lower()
            for name in names:
                yield *name.span(1), "family" if name is names[-1] else role, name[1].lower()


def _mentions(text: str, roles: dict[str, str]) -> Iterator[tuple[int, int, str, str]]:
    """Every capitalised mention of the given names, also as part of a word with hyphens."""
    for word in MENTION.finditer(text):
        if word[0].lower() in roles:
            parts = [(word.start(), word[0])]
        else:
            parts = [(word.start() + p.start(), p[0]) for p in re.finditer(r"\w+", word[0])] if not word[0].isalnum() else []
        for start, part in parts:
            if part[0].isupper() and (value := part.lower()) in roles:
                yield start, start + len(part), roles[value], value


def find_entities(text: str | None) -> list[tuple[int, int, str, str]]:
    """Personal data as (start, end, kind, value), in order and without overlaps.

    The value is what all spellings of one entity share: lower-case letters, the digits
    alone, or a phone number's digits after country code and trunk prefix. A name is found
    by a title or a common first name at its start, or, for two capitalised words, by an
    English word beside them that goes with persons; its last word is the family name. Each
    name so found is then found wherever the text has it, capitalised.
    """
    text = text or ""
    found = []
    if "@" in text:
        found += [(*m.span(), "email", m[0].lower()) for m in EMAIL.finditer(text)]
    if text.count(":") > 1:
        found += [(*m.span(), "ip6", v) for m in ADDRESS6.finditer(text) if (v := _address6(m[0]))]
    if re.search(r"\d\D?\d\D{0,3}\d", text):
        found += [(*m.span(), "ip", m[0]) for m in ADDRESS.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        found += [(*m.span(), "iban", v) for m in IBAN.finditer(text) if _rest(v := m[0].replace(" ", "")) == 1]
        found += [(*m.span(), "card", d) for m in CARD.finditer(text) if _luhn(d := re.sub(r"\D", "", m[0])) == 0]
        for pattern, most in ((PHONE, 15), (NATIONAL, 11)):
            found += [(*m.span(), "phone", _subscriber(m[0])) for m in pattern.finditer(text) if 9 <= len(re.sub(r"\D", "", m[0])) <= most]
    if persons := list(_persons(text)):
        found += persons
        found += _mentions(text, {value: kind for *_, kind, value in reversed(persons) if len(value) > 1})
    kept, end = [], 0
    for entity in sorted(found, key=lambda e: (e[0], -e[1])):
        if entity[0] >= end:
            kept.append(entity)
            end = entity[1]
    return kept


def _numbers(key: bytes, *parts: object) -> Callable[[int], int]:
    """Draws below a limit that depend on the key and the parts alone."""
    state = {"n": 0, "pool": 0, "left": 1}

    def draw(limit: int) -> int:
        if state["left"] < limit << 32:
            message = "\x1f".join(map(str, (*parts, state["n"]))).encode()
            state.update(n=state["n"] + 1, pool=int.from_bytes(hmac.digest(key, message, "sha256")), left=1 << 256)
        state["pool"], drawn = divmod(state["pool"], limit)
        state["left"] //= limit
        return drawn

    return draw


def invent(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """A value of the same kind and form, always the same for one key, value and attempt.

    Letters stand for letters and digits for digits. E-mail addresses keep their last label,
    and one domain stays one domain; card numbers keep the first digit and a sound check digit,
    account numbers the country and sound check digits; names keep gender and script. Names
    and e-mail addresses grow with every fourth attempt, so that there is always one left.
    """
    draw = _numbers(key, kind, value, attempt)
    letter = lambda d: chr(97 + d(26))
    swap = lambda s, d: "".join(str(d(10)) if c.isdigit() else letter(d) if c.isalpha() else c for c in s)
    if kind == "email":
        name, _, domain = value.partition("@")
        labels, _, last = domain.rpartition(".")
        name += "x" * (attempt // 4)
        return f"{swap(name, draw)}@{swap(labels, _numbers(key, 'domain', domain))}.{last}"
    if kind == "ip":
        return ".".join(str(1 + draw(254)) for _ in range(4))
    if kind == "phone":
        return "".join(str(2 + draw(8) if i in (0, 3) else draw(10)) for i in range(len(value)))
    if kind == "ip6":
        return "".join(c if c == ":" else "123456789abcdef"[draw(15)] for c in value)
    if kind == "iban":
        body = swap(value[4:], draw).upper()
        return f"{value[:2]}{98 - _rest(value[:2] + '00' + body):02}{body}"
    if kind == "card":
        body = value[0] + "".join(str(draw(10)) for _ in value[2:])
        return body + str(-_luhn(body + "0") % 10)
    script = "cyrillic" if re.search("[а-яё]", value) else "greek" if re.search("[α-ωά-ώ]", value) else "latin"
    syllables, female, male = (s.split() for s in SYLLABLES[script])
    stem = "".join(syllables[draw(len(syllables))] for _ in range(2 + draw(2) + attempt // 4))
    ends = {"female": female, "male": male}.get(kind, [""])
    return stem + ends[draw(len(ends))]


def fitted(original: str, surrogate: str, kind: str) -> str:
    """A surrogate value written the way the original is: its separators, or its capitals.

    A phone number keeps the country code or trunk prefix that it is written with.
    """
    if kind in ("phone", "card", "iban"):
        written = "".join(c for c in original if c.isalnum())
        new = iter(written[: len(written) - len(surrogate)] + surrogate)
        return "".join(next(new) if c.isalnum() else c for c in original)
    if len(original) > 1 and original.isupper():
        return surrogate.upper()
    return surrogate.capitalize() if kind in ROLES else surrogate


def _sort(kind: str = "kind") -> Column:
    """Kinds that share their surrogates: all names are one sort."""
    return F.when(F.col(kind).isin(*ROLES), "name").otherwise(F.col(kind))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give each distinct value of a sort a ``surrogate`` that no other value has, as (sort, value, surrogate).

    All kinds of names are one sort. A name found with a gender anywhere keeps it, the more
    frequent one if there are two. Values whose surrogate is taken, or is itself a value found
    in the texts, draw again; of those with one surrogate, whoever drew it earliest keeps it.
    """
    secret = key.encode()

    @F.pandas_udf("string")
    def drawn(kinds: pd.Series, values: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([invent(secret, *entity) for entity in zip(kinds, values, attempts)], dtype=object)

    counted = entities.groupBy(_sort().alias("sort"), "value", "kind").agg(F.count("*").alias("n"))
    found = pin(counted.groupBy("sort", "value").agg(F.max_by("kind", F.struct(F.col("kind") != "family", "n", "kind")).alias("kind")))
    real = found.select(F.col("value").alias("surrogate"), F.lit(True).alias("real")).distinct()
    known = pin(found.withColumn("attempt", F.lit(0)).withColumn("surrogate", drawn("kind", "value", "attempt")))
    first = Window.partitionBy("surrogate").orderBy("attempt", "value", "sort")
    while True:
        again = (F.row_number().over(first) > 1) | F.col("real").isNotNull()
        judged = pin(known.join(real, "surrogate", "left").withColumn("again", again).select(*known.columns, "again"))
        if judged.where("again").isEmpty():
            return judged.select("sort", "value", "surrogate")
        redrawn = judged.where("again").withColumn("attempt", F.col("attempt") + 1).withColumn("surrogate", drawn("kind", "value", "attempt"))
        known = pin(judged.where(~F.col("again")).union(redrawn).drop("again"))


def _entities(text: Column) -> Column:
    @F.pandas_udf("array<struct<start:int,end:int,kind:string,value:string>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("start", "end", "kind", "value")
        for texts in batches:
            yield pd.Series([[dict(zip(names, e)) for e in find_entities(t)] for t in texts], dtype=object)

    return found(text)


def with_surrogates(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace personal data in the text and add ``n_replaced``; other columns stay.

    One entity gets one surrogate throughout all texts, and two entities never share one.
    Whoever has ``key`` can find out which surrogate a value gets, so keep it secret. Only
    texts with personal data are moved. NULL texts stay NULL.
    """
    whole = docs.withColumn("_found", _entities(F.col(text_col)))
    touched = pin(whole.where(F.size("_found") > 0)).withColumn("_row", F.monotonically_increasing_id())
    each = touched.select("_row", F.posexplode("_found").alias("at", "e")).select("_row", "at", "e.kind", "e.value")
    given = each.withColumn("sort", _sort()).join(assign_surrogates(each, key), ["sort", "value"])
    lists = given.groupBy("_row").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "surrogate"))), lambda s: s["surrogate"]).alias("_new"))

    @F.pandas_udf("string")
    def rewritten(texts: pd.Series, found: pd.Series, new: pd.Series) -> pd.Series:
        out = []
        for text, entities, surrogates in zip(texts, found, new):
            parts, end = [], 0
            for entity, surrogate in zip(entities, surrogates):
                parts += [text[end : entity["start"]], fitted(text[entity["start"] : entity["end"]], surrogate, entity["kind"])]
                end = entity["end"]
            out.append("".join(parts) + text[end:])
        return pd.Series(out, dtype=object)

    changed = touched.join(lists, "_row").withColumn(text_col, rewritten(text_col, "_found", "_new"))
    both = whole.where(F.size("_found") == 0).unionByName(changed.select(*whole.columns))
    return both.withColumn("n_replaced", F.size("_found")).drop("_found")


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many entities that were."""
    return with_surrogates(documents(spark, data_dir).select("doc_id", "text"), key="documents")
