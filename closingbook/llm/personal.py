"""Personal data in text, found, checked and scored with column expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Patterns start at a run's first character and never step back into a run, so long runs cost linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){11,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: The length of an account number in each country that has them.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _account() -> str:
    """An account number in group 1, as long as its country has them; other countries take the longest run of groups.

    Only the first four characters are consumed, so the search goes on inside a number that fails its check.
    """
    def groups(length: int) -> str:
        return f"(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}" + (f" ?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")

    known = [f"(?:{names.replace(' ', '|')})[0-9]{{2}}{groups(length)}" for length, names in ACCOUNT_LENGTHS.items()]
    other = f"(?!{'|'.join(ACCOUNT_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    return f"[A-Z](?<![A-Za-z0-9][A-Z])(?<=(?=((?:{'|'.join([*known, other])})(?![A-Za-z0-9])))[A-Z])[A-Z][0-9]{{2}}"


ACCOUNT = _account()

#: Kinds in order: pattern, a character sequence that every match has, score, words nearby that raise it.
KINDS = {
    "email": (EMAIL, "@", 0.9, "mail|contact|write"),
    "ip": (ADDRESS, ".", 0.5, "address|server|host|login"),
    "card": (CARD, "", 0.7, "card|credit|debit|visa|pay"),
    "phone": (PHONE, "+", 0.6, "phone|call|tel|mobile|fax"),
    "iban": (ACCOUNT, "", 0.9, "iban|bank|account|konto"),
}
BASE = ("email", "ip", "card", "phone")
NEARBY, RAISE = 40, 0.1


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the weighted digit sum is a multiple of ten."""
    def value(digit: Column, place: Column) -> Column:
        own = digit.cast("int")
        return F.when(place % 2 == 0, own).when(own > 4, own * 2 - 9).otherwise(own * 2)
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda total, x: total + x) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an account number, its first four characters moved to the end, leaves 1 when divided by 97."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)
    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def confirmed(kind: str, match: Column) -> Column:
    """The check that a match of ``kind`` must pass."""
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3)
                        & (F.lpad(F.substring(part, -3, 3), 3, "0") <= "255"))
    if kind == "card":
        return F.length(_digits(match)).between(12, 19) & luhn(_digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return mod_97(match) if kind == "iban" else F.lit(True)


def _located(text: Column, kind: str) -> Column:
    """Confirmed matches with their places, from the lengths of what the pattern consumes and of the text between."""
    pattern, mark, score, words = KINDS[kind]
    group = 1 if kind == "iban" else 0
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
                       lambda gap, match: F.struct(F.length(gap).cast("long").alias("gap"), match.alias("match")))
    none = F.expr("cast(array() as array<struct<start: bigint, match: string>>)")

    def add(done: Column, part: Column) -> Column:
        start, match = done["at"] + part["gap"], part["match"]
        good = match.isNotNull() & confirmed(kind, match)
        own = F.array(F.struct(start.alias("start"), match.alias("match")))
        consumed = F.lit(4) if group else F.coalesce(F.length(match), F.lit(0))
        return F.struct((start + consumed).alias("at"),
                        F.when(good, F.concat(done["found"], own)).otherwise(done["found"]).alias("found"))

    found = F.aggregate(parts, F.struct(F.lit(0).cast("long").alias("at"), none.alias("found")), add, lambda done: done["found"])

    def scored(span: Column) -> Column:
        start = span["start"]
        before = F.lower(F.substring(text, F.greatest(start - NEARBY, F.lit(0)).cast("int") + 1,
                                     F.least(start, F.lit(NEARBY)).cast("int")))
        return F.struct(start.alias("start"), F.lit(list(KINDS).index(kind)).alias("order"), F.lit(kind).alias("kind"),
                        (start + F.length(span["match"])).alias("end"),
                        (F.lit(score) + F.when(before.rlike(words), RAISE).otherwise(0.0)).alias("score"))

    possible = text.contains(mark) & text.rlike(pattern) if mark else text.rlike(pattern)
    empty = F.expr("cast(array() as array<struct<start: bigint, `order`: int, kind: string, `end`: bigint, score: double>>)")
    return F.when(possible, F.transform(found, scored)).otherwise(empty)


def spans_of(text: Column) -> Column:
    """All personal data in a text as ``array<struct<start, order, kind, end, score>>``, by start and then kind."""
    return F.array_sort(F.concat(*(_located(text, kind) for kind in KINDS)))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` for every row: what the patterns propose and the checks confirm, in code points.

    Cards must pass the Luhn check, account numbers the mod-97 check, and words shortly before a span raise its
    score. Matches that fail are dropped without another try, but account numbers are also sought inside them.
    Null and empty texts have no spans; repeated rows stay; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.select("doc_id", spans_of(F.col("text")).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans give one mark."""
    def cut(done: Column, span: Column) -> Column:
        at, fresh = done["at"], span["start"] >= done["at"]
        kept = F.substring(text, at.cast("int") + 1, (span["start"] - at).cast("int"))
        return F.struct(F.greatest(at, span["end"]).alias("at"),
                        F.when(fresh, F.concat(done["out"], kept, F.lit("["), F.upper(span["kind"]), F.lit("]")))
                        .otherwise(done["out"]).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, cut, lambda done: F.concat(
        done["out"], F.substring(text, done["at"].cast("int") + 1, F.length(text))))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data replaced in its text; all other columns and rows stay as they are."""
    text = F.col(text_col)
    return docs.withColumn(text_col, F.when(text.rlike("[0-9@]"), redacted(text, spans_of(text))).otherwise(text))
