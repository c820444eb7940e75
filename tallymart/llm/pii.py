"""Detect and mask personal data (PII) using only built-in Spark functions.

A regular expression finds candidate spans of each kind, a validator such as a checksum confirms
them, and context words raise or lower their score. Every pattern runs in linear time and constant
stack space on any input. Offsets are zero-based and count code points; end offsets are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.expressions import let, null_to_empty, running_sums

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.1

_MARK, _MARK_STAND_IN = "\x01", "\x02"
_SPAN_FIELDS = ("kind", "start", "end", "score")
_SPANS_SCHEMA = "array<struct<start:long,rank:int,end:long,kind:string,score:double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII. `score` is a valid match's score without context."""

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] = F.isnotnull
    supporting_words: str = ""
    opposing_words: str = ""
    # Prefilter: a substring present in every match. Texts without it are skipped.
    telltale: str = ""


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + index_from_right % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_digits(match)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, value: total + value)
    return F.length(_digits(match)).between(12, 19) & (checksum % 10 == 0)


def _is_iban(match: Column) -> Column:
    """Check that the match has 15 to 34 non-space characters and a valid IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.length(rotated).between(15, 34) & (remainder == 1)


def _is_ip_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone_number(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


_PHONE_WORDS = "phone telephone tel call mobile cell fax telefon téléphone teléfono"
_REFERENCE_WORDS = "order invoice tracking serial isbn sku"

# Valid matches of these kinds always meet the default minimum score, regardless of context.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.7,
        supporting_words="email mail contact write",
        telltale="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        0.6,
        _is_ip_address,
        "ip address host server client login",
        "version release build section",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        0.7,
        _is_card_number,
        "card credit debit visa mastercard amex payment karte carte tarjeta",
        _REFERENCE_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        _is_phone_number,
        _PHONE_WORDS,
        "",
        "+",
    ),
)
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?<!\w{5})(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        0.7,
        _is_iban,
        "iban bank account transfer konto compte cuenta",
    ),
    Recognizer(
        "ssn",
        r"[0-9]{3}(?<![\w-]{4})-[0-9]{2}-[0-9]{4}(?!-?\w)",
        0.5,
        _is_social_security_number,
        "ssn social security taxpayer",
        _REFERENCE_WORDS,
        "-",
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+(].)(?<![0-9)][ .-].)[0-9]{1,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}(?![.-]?\w)",
        0.3,
        _is_phone_number,
        _PHONE_WORDS,
        _REFERENCE_WORDS,
    ),
)


def _score(recognizer: Recognizer, text_before: Column, text_after: Column) -> Column:
    context_chars = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(
        " ", F.right(text_before, context_chars), F.left(text_after, context_chars)
    )
    score = F.lit(recognizer.score)
    for words, adjustment in (
        (recognizer.supporting_words, CONTEXT_BONUS),
        (recognizer.opposing_words, -CONTEXT_PENALTY),
    ):
        if words:
            has_context_word = context.rlike(rf"(?iU)\b(?:{'|'.join(words.split())})\b")
            score += F.when(has_context_word, adjustment).otherwise(0.0)
    return F.round(F.least(score, F.lit(1.0)), 2)


def _find_spans(recognizer: Recognizer, rank: int, text: Column) -> Column:
    """Find spans in one regex pass that splits the text into alternating non-matches and matches."""

    def build_valid_spans(segments: Column, offsets: Column) -> Column:
        match_indices = F.sequence(F.lit(1), F.size(segments) - 1, F.lit(2))
        return F.transform(
            F.filter(match_indices, lambda i: recognizer.confirm(segments[i])),
            lambda i: F.struct(
                offsets[i].alias("start"),
                F.lit(rank).alias("rank"),
                offsets[i + 1].alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                _score(recognizer, segments[i - 1], segments[i + 1]).alias("score"),
            ),
        )

    def locate_spans(segments: Column) -> Column:
        offsets = running_sums(F.transform(segments, lambda segment: F.length(segment)))
        return F.when(
            F.size(segments) > 1,
            let(offsets, lambda sums: build_valid_spans(segments, sums)),
        )

    delimited = F.regexp_replace(text, recognizer.pattern, f"{_MARK}$0{_MARK}")
    spans = F.when(
        text.contains(recognizer.telltale), let(F.split(delimited, _MARK), locate_spans)
    )
    return F.coalesce(spans, F.array().cast(_SPANS_SCHEMA))


def personal_data_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return an array of (kind, start, end, score), sorted by start and then by recognizer order.

    Spans of one kind are leftmost, non-overlapping matches; spans of different kinds may overlap.
    A match that fails validation is not retried in a shorter form. The context window extends
    `CONTEXT_CHARS` to either side, stopping at any adjacent match of the same kind.
    """

    def run_recognizers(sanitized_text: Column) -> Column:
        return F.concat(
            *(
                _find_spans(recognizer, rank, sanitized_text)
                for rank, recognizer in enumerate(recognizers)
            )
        )

    spans = let(
        F.replace(null_to_empty(text), F.lit(_MARK), F.lit(_MARK_STAND_IN)),
        run_recognizers,
    )
    return F.transform(
        F.sort_array(F.filter(spans, lambda span: span["score"] >= min_score)),
        lambda span: F.struct(*(span[name].alias(name) for name in _SPAN_FIELDS)),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with `[KIND]`. Overlapping spans are merged and take the first one's kind."""

    def replace_spans(
        detected_spans: Column, characters: Column, ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        # Starts and ends are sorted independently. A span begins a new merged interval if all
        # earlier spans have ended.
        def render_segment(span: Column, index: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            preceding_text = slice_text(ends[index], span["start"])
            return F.when(
                span["start"] >= ends[index], F.concat(preceding_text, placeholder)
            )

        trailing_text = slice_text(F.array_max(ends), F.size(characters))
        return F.concat(
            F.array_join(F.transform(detected_spans, render_segment), ""), trailing_text
        )

    def mask(detected_spans: Column) -> Column:
        ends = F.sort_array(
            F.array_append(detected_spans["end"], F.lit(0).cast("long"))
        )
        masked_text = let(
            F.split(text, ""),
            lambda chars: let(
                ends,
                lambda sorted_ends: replace_spans(detected_spans, chars, sorted_ends),
            ),
        )
        return F.when(F.size(detected_spans) > 0, masked_text).otherwise(text)

    return let(spans, mask)


def find_personal_data(
    docs: DataFrame,
    *,
    text_column: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a `spans` column by applying `personal_data_spans` to the full text, without a shuffle.

    Null and empty texts have no spans. Duplicate rows are processed independently. An existing
    `spans` column is replaced; all other columns pass through.
    """
    return docs.withColumn(
        "spans", personal_data_spans(text_column, recognizers, min_score)
    )


def mask_personal_data(
    docs: DataFrame,
    *,
    text_column: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace the personal data in each text with placeholders such as `[EMAIL]`.

    No rows are dropped. Null texts, texts without personal data and all other columns are left
    unchanged.
    """
    spans = personal_data_spans(text_column, recognizers, min_score)
    return docs.withColumn(text_column, mask_spans(F.col(text_column), spans))
