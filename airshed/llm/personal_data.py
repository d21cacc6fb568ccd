"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Everything is a Spark column expression; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.common import text_of
from airshed.llm.spans import find_matches, no_matches


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``sign`` is a short pattern that every text with a match holds, ``score``
    the kind's own score; ``raised_by`` and ``lowered_by`` are the words before
    a match that change it.
    """

    name: str
    sign: str
    pattern: str
    score: float
    raised_by: str
    lowered_by: str


# Runs that a match may start in are entered at their first character or right
# after the previous match (\G), and never given back (++).  That finds the same
# matches as the plain patterns, in time linear in the text.
_LOCAL = r"[A-Za-z0-9._%+-]"
_PART = r"[0-9]++"
# Countries by the length of their account numbers.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FK FO FI GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in _IBAN_LENGTHS.items()
)
KINDS = (
    Kind("email", "@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9,
         "e-?mail|contact|write|mailto", "example|noreply"),
    Kind("ip", r"[0-9]\.[0-9]", rf"(?=[0-9])(?:\G|(?<![0-9])){_PART}\.{_PART}\.{_PART}\.{_PART}", 0.5,
         "ip|address|host|server|login", "version|release|section"),
    Kind("card", r"[0-9][\x20-]?[0-9]", r"[0-9](?:\x20?[0-9]|-[0-9])++", 0.7,
         "card|visa|credit|debit|payment", "order|serial|isbn|tracking"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7,
         "phone|tel|call|mobile|fax|whatsapp", "order|serial|version"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Z0-9])", 0.8,
         "iban|account|bank|transfer", "serial|order"),
)
CONTEXT = 40
NUDGE = 0.2
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _remainder_97(iban: Column) -> Column:
    """The account number with its first four characters moved to the end and letters as 10 to 35, modulo 97."""
    turned = F.concat(F.substring(iban, 5, 34), F.substring(iban, 1, 4))
    return F.aggregate(
        F.split(turned, ""),
        F.lit(0),
        lambda rest, c: F.when(c == "", rest)
        .when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97)
        .otherwise((rest * 100 + F.ascii(c) - 55) % 97),
    )


def _confirmed(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.regexp_like(match, F.lit(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "iban":
        plain = F.replace(match, F.lit(" "), F.lit(""))
        return F.when(F.length(plain).between(15, 34), _remainder_97(plain) == 1).otherwise(False)
    return F.lit(True)


def _spans(text: Column, kind: Kind, order: int) -> Column:
    def span(m: Column) -> Column:
        near = F.lower(m["before"])
        nudge = F.when(F.regexp_like(near, F.lit(rf"\b(?:{kind.raised_by})\b")), NUDGE).when(
            F.regexp_like(near, F.lit(rf"\b(?:{kind.lowered_by})\b")), -NUDGE
        ).otherwise(0.0)
        return F.struct(
            m["first"].alias("first"),
            F.lit(order).alias("order"),
            m["last"].alias("last"),
            F.lit(kind.name).alias("kind"),
            m["match"].alias("match"),
            F.round(F.least(F.lit(1.0), nudge + kind.score), 2).alias("score"),
        )

    likely = text.contains(kind.sign) if len(kind.sign) == 1 else F.regexp_like(text, F.lit(kind.sign))
    matches = F.when(likely, find_matches(text, kind.pattern, CONTEXT)).otherwise(no_matches())
    return F.transform(F.filter(matches, lambda m: _confirmed(kind.name, m["match"])), span)


def find_personal_data(docs: DataFrame, text_col: str = "text", into: str = "personal_data") -> DataFrame:
    """Add the personal data found in each text as an array of spans.

    A span has ``first`` and ``last`` (code points, end exclusive), ``kind``
    (``email``, ``ip``, ``card``, ``phone`` or ``iban``), ``match`` and
    ``score`` (0 to 1): the kind's own score, raised or lowered by words among
    the 40 characters before the match.  Spans are ordered by start, then in
    the order of the kinds above; spans of different kinds may overlap.

    A null or empty text has no spans.  Every row is kept as it is, repeated
    rows included; a column already named ``into`` is replaced.
    """
    text = text_of(text_col)
    found = [_spans(text, kind, order) for order, kind in enumerate(KINDS)]
    return docs.withColumn(into, F.sort_array(F.concat(*found)))
