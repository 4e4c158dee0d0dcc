"""PII entity types, regex patterns for candidate spans, and labeling functions that vote on those spans.

A vote is 1 for PII, -1 for non-PII, and 0 to abstain. Patterns are written to match in linear time
without growing the stack, even on arbitrarily long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    conv,
    flatten,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
)

from riskframes.llm.expressions import extract_matches_with_context

CONTEXT_CHARS = 40

# Gazetteers. Each is a list of words, most in alphabetical order.
GIVEN_NAMES = """Ahmed Alice Ana Andrea Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena Elizabeth
    Emily Emma Fatima François Hans Isabel James Jane Javier Jean Jennifer John José Juan Julia Jürgen Karl Klaus Laura
    Linda Luis Maria María Marie Mary Michael Mohammed Nicolas Olga Paul Peter Pierre Priya Richard Robert Sarah
    Sophie Susan Thomas Ursula Wei William""".split()
NOT_NAMES = """Agreement Airport Avenue Bank Bridge Center Church City College Company Corporation County Foundation
    Hospital Hotel Inc Institute Island Lake License Limited Museum Park Press River Road School Street The
    University""".split()
STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way".split()
MAIL_DOMAINS = "com de edu es fr gov io net org uk".split()
DIALLING_CODES = (
    "1 7 20 27 31 32 33 34 39 41 43 44 46 48 49 52 55 61 81 82 86 91".split()
)
CARD_PREFIXES = "34 35 37 4 51 52 53 54 55 6011 62 65".split()
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split()
KEY_PREFIXES = "AIza AKIA ASIA eyJ ghp_ glpat- sk- sk_live_ xoxb- xoxp-".split()
# Context words indicating that the following number or code is not PII.
NON_PII_CUES = """build checksum commit digest invoice isbn md5 order part release serial sha sha1 sha256 sku
    version""".split()


def _build_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    luhn_sum = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(
        length(_extract_digits(value)).between(13, 19), luhn_sum % 10 == 0
    ).otherwise(False)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            remainder * when(character > "9", 100).otherwise(10)
            + conv(character, 36, 10).cast("int")
        ) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_mod97) == 1


@dataclass(frozen=True)
class EntityType:
    """A PII entity type. A well-formed match of a `base` type is always PII, regardless of the other votes."""

    name: str
    pattern: str
    cues: str
    well_formed: Callable[[Column], Column] | None = None
    listed: str | None = None
    barred: str | None = None
    needs: str | None = "digit"
    base: bool = False


ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="contact correo courriel e-mail email mail mailto",
        well_formed=lambda value: lit(True),
        listed=rf"\.{_build_alternation(MAIL_DOMAINS)}$",
        needs="at",
        base=True,
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="address client host ip server",
        well_formed=_is_ipv4_address,
        base=True,
    ),
    EntityType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        cues="amex card carte karte kreditkarte mastercard tarjeta visa",
        well_formed=_is_card_number,
        listed=rf"^(?=(?:[0-9][ -]?){{15,16}}$){_build_alternation(CARD_PREFIXES)}",
        base=True,
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues="call fax mobile phone tel telefon teléfono téléphone",
        well_formed=lambda value: length(_extract_digits(value)).between(9, 15),
        listed=rf"^\+{_build_alternation(DIALLING_CODES)}[ (.-].{{7,16}}$",
        base=True,
    ),
    EntityType(
        "local_phone",
        r"(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}",
        cues="call fax mobile phone tel telefon teléfono téléphone",
        well_formed=lambda value: _extract_digits(value).rlike("^[2-9]..[2-9]"),
    ),
    EntityType(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}",
        cues="id security ssn taxpayer",
        well_formed=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    EntityType(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        cues="account compte cuenta iban konto",
        well_formed=_is_iban,
        listed=f"^{_build_alternation(IBAN_COUNTRIES)}",
    ),
    EntityType(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        cues="apikey bearer key passwd password secret token",
        listed=f"^{_build_alternation(KEY_PREFIXES)}",
    ),
    EntityType(
        "street_address",
        r"(?<![0-9.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        cues="address adresse dirección lives resides ship",
        listed=f" {_build_alternation(STREET_TYPES)}$",
    ),
    EntityType(
        "person",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!\b(?:Dear|Dr|Frau|Herr|Mme|Mr|Mrs|Ms))(?: \p{Lu}\p{Ll}++){1,2}",
        cues="author dear dr frau herr madame mme monsieur mr mrs ms name prof señor señora signed",
        listed=f"(?:^| ){_build_alternation(GIVEN_NAMES)} ",
        barred=f"(?:^| ){_build_alternation(NOT_NAMES)}(?: |$)",
        needs=None,
    ),
)


def _vote(is_negative: Column | None, is_positive: Column | None) -> Column:
    vote = when(lit(False) if is_negative is None else is_negative, -1)
    return vote.when(lit(False) if is_positive is None else is_positive, 1).otherwise(0)


def _follows_cue(span: Column, cues: list[str]) -> Column:
    """Return whether a cue word precedes the span, with at most two words in between."""
    return span["before"].rlike(
        rf"(?iu)(?<!\p{{L}}){_build_alternation(cues)}(?: \p{{L}}++){{0,2}}[^\p{{L}}\n]{{1,5}}$"
    )


def _label_by_format(kind: EntityType, span: Column) -> Column:
    return (
        when(kind.well_formed(span["value"]), 1).otherwise(-1)
        if kind.well_formed
        else lit(0)
    )


def _label_by_placeholder(_kind: EntityType, span: Column) -> Column:
    return _vote(
        translate(span["value"], " .-", "").rlike(r"^.{1,4}$|(.)\1{6}|1234567"), None
    )


def _label_by_gazetteer(kind: EntityType, span: Column) -> Column:
    return _vote(
        kind.barred and span["value"].rlike(kind.barred),
        kind.listed and span["value"].rlike(kind.listed),
    )


def _label_by_cue(kind: EntityType, span: Column) -> Column:
    return _vote(None, _follows_cue(span, kind.cues.split()))


def _label_by_non_pii_cue(_kind: EntityType, span: Column) -> Column:
    return _vote(_follows_cue(span, NON_PII_CUES), None)


def _label_by_boundary(_kind: EntityType, span: Column) -> Column:
    return _vote(
        span["before"].rlike(r"[\p{L}0-9]\z")
        | span["after"].rlike(r"^(?:\p{L}|[.-]?[0-9])"),
        None,
    )


# Labeling functions and their prior accuracies.
LABELERS = {
    "format": (_label_by_format, 0.9),
    "placeholder": (_label_by_placeholder, 0.9),
    "gazetteer": (_label_by_gazetteer, 0.75),
    "cue": (_label_by_cue, 0.85),
    "impersonal_cue": (_label_by_non_pii_cue, 0.95),
    "boundary": (_label_by_boundary, 0.9),
}
# Features for the final classifier, in addition to the entity type and the votes.
SPAN_FEATURES = {
    "assigned": lambda span: span["before"].rlike(r"""[:=] ?["']?\z"""),
    "enclosed": lambda span: span["after"].rlike(r"""^["')>\]]"""),
    "starts_line": lambda span: span["before"].rlike(r"(?:^|\n)\z"),
    "long": lambda span: span["end"] - span["start"] >= 12,
}


def extract_candidate_spans(text: Column) -> Column:
    """Extract candidate PII spans from a text, ordered by entity type and start offset.

    Each span is a struct of `kind` (index into `ENTITY_TYPES`), `start`, `end`, `votes` and `traits`.
    """

    def extract_for_type(
        type_index: int, kind: EntityType, char_flags: Column
    ) -> Column:
        def label_span(span: Column) -> Column:
            return struct(
                lit(type_index).alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
                array(*(labeler(kind, span) for labeler, _ in LABELERS.values())).alias(
                    "votes"
                ),
                array(
                    *(feature(span).cast("int") for feature in SPAN_FEATURES.values())
                ).alias("traits"),
            )

        labeled_spans = transform(
            extract_matches_with_context(text, kind.pattern, CONTEXT_CHARS), label_span
        )
        return (
            when(char_flags[kind.needs], labeled_spans) if kind.needs else labeled_spans
        )

    def extract_for_all_types(char_flags: Column) -> Column:
        return flatten(
            array_compact(
                array(
                    *(
                        extract_for_type(i, kind, char_flags)
                        for i, kind in enumerate(ENTITY_TYPES)
                    )
                )
            )
        )

    prefilter_flags = struct(
        text.contains("@").alias("at"), text.rlike("[0-9]").alias("digit")
    )
    return flatten(transform(array(prefilter_flags), extract_for_all_types))


def is_base_span(span: Column) -> Column:
    """Return whether a span is a well-formed match of a base entity type."""
    base_type_indices = [i for i, kind in enumerate(ENTITY_TYPES) if kind.base]
    return span["kind"].isin(base_type_indices) & (
        span["votes"][list(LABELERS).index("format")] == 1
    )
