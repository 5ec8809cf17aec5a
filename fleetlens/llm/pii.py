"""PII detection and masking using only Spark built-in functions, with no shuffles or Python UDFs.

A regex finds candidate spans, a validator accepts or rejects each, and context keywords adjust its score.
Matches of one kind are leftmost and non-overlapping; substrings of a rejected match are not retried. Offsets are
zero-based code point positions, end exclusive. Runtime is linear in text length, regardless of the match count.
Rows are processed independently, so duplicates are preserved. A null text has no spans.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Context window size on each side of a span, truncated at the adjacent candidate of the same kind.
CONTEXT_CHARACTERS = 40
# Score boost for a positive context keyword and penalty for a negative one, in hundredths.
_SUPPORT, _CONTRADICTION = 35, 20
# Keywords indicating that a nearby number is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "version|build|release|order|invoice|isbn|serial|sku|tracking|dummy|placeholder"
)

_SPANS_SCHEMA = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"
_SCAN_CHUNK_SIZE = 128


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        # Map every second digit to the digit sum of its doubled value.
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit), F.lit(0), add
        )
        % 10
        == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Validate the ISO 13616 checksum of an IBAN containing only uppercase letters and digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _strip_separators(match: Column) -> Column:
    return F.translate(match, " ().+-", "")


def _is_valid_card_number(match: Column) -> Column:
    return F.when(
        F.length(_strip_separators(match)).between(12, 19),
        passes_luhn(_strip_separators(match)),
    ).otherwise(False)


def _is_valid_ipv4_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. ``pattern`` only runs on texts that match the cheap prefilter ``clue``."""

    kind: str
    clue: str
    pattern: str
    score: int
    supporting_words: str
    confirms: Callable[[Column], Column] = lambda match: F.lit(True)


# Possessive quantifiers and lookbehinds don't change matches; they keep long runs linear and avoid JVM stack overflows.
RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        90,
        "e-?mail|mail|mailto|contact|courriel|correo",
    ),
    Recognizer(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        70,
        "ip|ipv4|host|server|client",
        _is_valid_ipv4_address,
    ),
    Recognizer(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        75,
        "card|credit|debit|visa|mastercard|amex|carte|karte|tarjeta",
        _is_valid_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        70,
        "phone|telephone|tel|mobile|cell|call|fax|telefon",
        lambda match: F.length(_strip_separators(match)).between(9, 15),
    ),
    Recognizer(
        "iban",
        "[A-Z][0-9]{2}",
        f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9])(?:{_IBAN_PATTERN})(?![A-Za-z0-9])",
        85,
        "iban|account|bank|transfer|konto|compte|cuenta",
        lambda match: passes_mod_97(F.translate(match, " ", "")),
    ),
    Recognizer(
        "ssn",
        "-[0-9]{2}-",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        35,
        "ssn|social security|taxpayer",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    Recognizer(
        "local_phone",
        "[0-9]{3}[ .-][0-9]{4}",
        r"(?=[(0-9])(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        35,
        "phone|telephone|tel|mobile|cell|call|fax|telefon",
    ),
)


def find_pii_spans(
    text: Column | str,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return an array of (``kind``, ``start``, ``end``, ``score``), sorted by start, then by ``recognizers`` order.

    At the default ``min_score``, validated email addresses, IP addresses, card numbers, international phone
    numbers and IBANs are returned regardless of context. Other kinds require a positive context keyword.
    """
    text = F.coalesce(text, F.lit(""))
    candidates = F.concat(
        *(
            _find_recognizer_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    spans = F.sort_array(F.filter(candidates, lambda span: span["score"] >= min_score))
    return F.transform(
        spans,
        lambda span: F.struct(
            *(span[f].alias(f) for f in ("kind", "start", "end", "score"))
        ),
    )


def mask_pii(
    documents: DataFrame, *, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Other columns and null texts are unchanged.
    """
    original = F.col(text)

    def build_masked_text(
        spans: Column, max_ends: Column, utf32_bytes: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any in the text.
            segment = F.substr(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), segment), "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            label = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= max_ends[index],
                F.concat(slice_text(max_ends[index], span["start"]), label),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(original))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    def mask_spans(spans: Column) -> Column:
        max_ends = _prefix_scan(
            F.transform(spans, lambda span: span["end"]), F.greatest
        )
        # UTF-32 is fixed-width, so substrings can be sliced by byte offset without scanning the text.
        bindings = F.struct(
            max_ends.alias("covered"), F.encode(original, "UTF-32").alias("wide")
        )
        masked_text = _let(
            bindings,
            lambda bound: build_masked_text(spans, bound["covered"], bound["wide"]),
        )
        return F.when(F.size(spans) > 0, masked_text).otherwise(original)

    return documents.withColumn(
        text, _let(find_pii_spans(original, min_score), mask_spans)
    )


def _find_recognizer_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Find and score one recognizer's spans. Offsets are cumulative lengths of the alternating gaps and matches."""

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, index: Column) -> Column:
            context_size = F.lit(CONTEXT_CHARACTERS)
            context = F.concat_ws(
                " ",
                F.right(gaps[index], context_size),
                F.left(gaps[index + 1], context_size),
            )
            score = (
                F.lit(recognizer.score)
                + _contains_keyword(context, recognizer.supporting_words) * _SUPPORT
                - _contains_keyword(context, _NEGATIVE_CONTEXT_WORDS) * _CONTRADICTION
            )
            end = ends[index + 1]
            fields = (
                end - F.length(match),
                F.lit(rank),
                end,
                F.lit(recognizer.kind),
                F.least(score, F.lit(100)) / 100,
            )
            return F.when(recognizer.confirms(match), F.struct(*fields))

        return F.filter(
            F.transform(matches, build_span), lambda span: span.isNotNull()
        ).cast(_SPANS_SCHEMA)

    def locate_matches(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]
        segment_lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return _let(
            _prefix_scan(segment_lengths, add),
            lambda ends: build_spans(matches, gaps, ends),
        )

    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    parts = F.struct(
        matches.alias("matches"), F.split(text, recognizer.pattern).alias("gaps")
    )
    return F.when(text.rlike(recognizer.clue), _let(parts, locate_matches)).otherwise(
        F.array().cast(_SPANS_SCHEMA)
    )


def _contains_keyword(text: Column, keywords: str) -> Column:
    return text.rlike(rf"(?i)\b(?:{keywords})\b").cast("int")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse in ``body``. Spark does not eliminate common subexpressions inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the cumulative results of ``combine``. Scans in chunks because appends copy the array."""

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial).cast("array<int>"),
            lambda acc, value: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), value))
            ),
        )

    def split_into_chunks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_SCAN_CHUNK_SIZE)
        )
        return F.transform(
            starts, lambda start: F.slice(items, start, _SCAN_CHUNK_SIZE)
        )

    def scan_chunks(chunks: Column) -> Column:
        def scan_with_carry(carries: Column) -> Column:
            return F.transform(
                chunks,
                lambda chunk, index: F.slice(
                    scan(chunk, carries[index]), 2, _SCAN_CHUNK_SIZE
                ),
            )

        totals = F.transform(
            chunks,
            lambda chunk: F.aggregate(chunk, F.lit(0), lambda a, b: combine(a, b)),
        )
        return F.concat(
            F.array(F.lit(0)), F.flatten(_let(scan(totals, F.lit(0)), scan_with_carry))
        )

    return _let(_let(values, split_into_chunks), scan_chunks)
