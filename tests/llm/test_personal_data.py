import random
import re

import numpy as np
import pytest

from riskframes.llm.personal_data import (
    estimate_accuracies,
    find_personal_data,
    mask_personal_data,
)
from tests.comparison import collect_by_key, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, with_clashing_columns

# All names, addresses, numbers and keys in this file are synthetic test data.
FRAGMENTS = [
    *"@ . - + _ ( ) 0 7 a é 😀 255 256 x@y.z 1.2.3.4 010.0000000000002.3.4".split(),
    *(
        " ",
        "\n",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (487) 555-7209",
        "+49 30 12",
    ),
]


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def base_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_regexes(spark):
    texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=25)) for seed in range(400)
    ]
    texts += ["a@b.c_d@e.f", "😀 a@b.cc, " * 3_000]
    rows = collect_by_key(find_personal_data(make_documents_df(spark, texts)))
    actual = [
        [(span.kind, span.start, span.end) for span in rows[n].spans if span.base]
        for n in range(len(texts))
    ]
    assert actual == [*map(base_spans, texts)]


def test_voting_detects_additional_pii_without_false_positives(spark):
    pii_cases = {
        'token = "ab8ca1b325bc4f85aa6a79e73fc4cbfc2098878e"': "secret",
        "Dear Zorba Quillfeather, hello": "person",
        "met Maria Okonkwo today": "person",
        "at 12 Larch Tree Road now": "street_address",
        "call (487) 555-7209": "local_phone",
        "ssn 219-09-9999": "national_id",
        "pay DE89 3704 0044 0532 0130 00 soon": "iban",
    }
    non_pii_texts = [
        "commit ab8ca1b325bc4f85aa6a79e73fc4cbfc2098878e",
        "under the Apache License, Version 2.0",
        "the Great Barrier Reef in 1998",
        "part 487-555-7209",
        "4736962573099582 and 1.2.3.400",
    ]
    long_texts = [
        "7" * 100_000,
        "1 " * 50_000,
        "a@b" + ".c" * 50_000 + "@",
        "+1" + " " * 100_000,
    ]
    rows = collect_by_key(
        find_personal_data(
            make_documents_df(
                spark, [*pii_cases, *non_pii_texts, *EDGE_CASE_TEXTS, *long_texts]
            )
        )
    )
    kinds = [[span.kind for span in row.spans] for _, row in sorted(rows.items())]
    assert kinds[: len(pii_cases)] == [[kind] for kind in pii_cases.values()]
    assert kinds[len(pii_cases) :] == [[]] * (
        len(non_pii_texts) + len(EDGE_CASE_TEXTS) + 2
    ) + [["email"], []]


def test_masking_merges_overlaps_without_python_udfs_or_shuffles(spark):
    texts = [
        "é😀 a@b.cc 1.2.3.4",
        "x1.2.3.4y@b.cc+1 (487) 555-7209.",
        "plain",
        "plain",
        "",
        None,
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts, ids=[0, 1, 2, 2, 3, None])
    ).selectExpr("*", "9L as n_chars")
    masked_df = mask_personal_data(docs_df)
    assert masked_df.dtypes == docs_df.dtypes
    assert [
        row[1:] for row in collect_sorted_tuples(masked_df, "doc_id", "text", "n_chars")
    ] == [
        (None, 9),
        ("é😀 [EMAIL] [IP]", 15),
        ("[EMAIL][PHONE].", 15),
        ("plain", 5),
        ("plain", 5),
        ("", 0),
    ]
    assert not re.search(
        "Python|Arrow|Exchange",
        masked_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_masking_preserves_surrounding_text_at_any_span_offset(spark):
    texts = [
        "😀" * n + "\r\na@b.cc" + " é\n" * (n % 7 * 50) + " a@b.cc" * (n % 2)
        for n in range(520)
    ]
    masked_df = mask_personal_data(make_documents_df(spark, texts))
    assert collect_sorted_tuples(masked_df) == [
        (n, text.replace("a@b.cc", "[EMAIL]")) for n, text in enumerate(texts)
    ]


def test_estimates_accuracies_from_unlabelled_votes():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.6, 0.9, 0.7, 0.8, 0.85])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((20_000, 6)) < accuracies, 1, -1)
        * (rng.random((20_000, 6)) < 0.9)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated, _ = estimate_accuracies(patterns, np.zeros(len(counts), bool), counts)
    assert estimated == pytest.approx(accuracies, abs=0.02)
