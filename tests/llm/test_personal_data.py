"""Tests for PII detection and redaction. All addresses, numbers and keys in this file are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.corpus import collect_by_id, make_documents_df, records
from tests.support import read_rows
from visatide.llm.personal_data import BootstrapConfig, find_personal_data, redact_spans
from visatide.llm.queries import personal_data_spans


def is_card(value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}


def reference_base_spans(text):
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span[1])


def get_spans(row, *kinds):
    return [
        (span["kind"], span["start"], span["end"])
        for span in row["spans"]
        if span["kind"] in kinds
    ]


def collect_identifiers(df):
    return {
        row["text"][start:end]
        for row in records(df)
        for _, start, end in get_spans(row, "identifier")
    }


def test_base_spans_match_python_reference(spark, sample_dir):
    rows_by_id = collect_by_id(personal_data_spans(spark, sample_dir))
    documents = read_rows(sample_dir, "documents")
    assert len(rows_by_id) == len(documents)
    for document in documents:
        row, spans = rows_by_id[document["doc_id"]], reference_base_spans(
            document["text"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PII_PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        ]
        assert set(serialized_spans) <= set(row["spans"].split(","))


def test_overlapping_and_adjacent_matches(spark):
    fragments = [
        *"a.@+- ()😀é\n",
        "1",
        "25",
        "256",
        "007",
        "x@y.zz",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "99999999999.1.1.1 000000000001.1.1.1",
        "1.2.3.4@x.yz",
        "300.1.2.3.4",
    ]
    rows = records(
        find_personal_data(
            make_documents_df(
                spark, [*enumerate(texts), (0, texts[0]), (None, "x@y.zz")]
            )
        )
    )

    assert sorted(row["doc_id"] for row in rows) == [0, *range(len(texts))]
    for row in rows:
        assert get_spans(row, *PII_PATTERNS) == reference_base_spans(
            texts[row["doc_id"]]
        )


def test_long_repetitive_text_does_not_overflow_or_hang(spark):
    runs = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a-" * 150_000,
        "é " * 150_000,
    ]
    texts = [f"{run}; x@y.zz" for run in runs] + [
        "x@" + "y." * 100_000 + "z",
        "é x@y.zz " * 20_000,
    ]
    rows_by_id = collect_by_id(
        find_personal_data(make_documents_df(spark, enumerate(texts)))
    )
    assert [
        len(get_spans(rows_by_id[n], *PII_PATTERNS)) for n in range(len(texts))
    ] == [1] * 6 + [20_000]
    assert get_spans(rows_by_id[6], "email")[-1] == ("email", 179_993, 179_999)


def test_bootstrapping_expands_from_seeds_each_round(spark):
    member_ids = [f"MB-{n}4471" for n in range(12)]
    texts = [f"Please contact user{n}@mail.example" for n in range(120)]
    texts += [
        f"{prefix} {member_id}"
        for member_id in member_ids
        for prefix in ("Please contact", "Membership:")
    ]
    texts += [
        "Membership: ZZ/99120",
        "Nothing but MB-04471 here",
        *(f"Shipped in crate {n}00123" for n in range(9)),
    ]
    docs_df = make_documents_df(spark, enumerate(texts))

    assert collect_identifiers(
        find_personal_data(docs_df, BootstrapConfig(rounds=1))
    ) == set(member_ids)
    assert collect_identifiers(find_personal_data(docs_df)) == {*member_ids, "ZZ/99120"}


def test_known_values_act_as_seeds_and_duplicates_add_no_support(spark):
    texts = (
        [f"account AC{n}0917" for n in range(8)]
        + ["ask one@mail.example"] * 50
        + ["ask 20240101"]
    )
    known_df = spark.createDataFrame(
        [(f"AC{n}0917",) for n in range(7)], "value string"
    )
    result_df = find_personal_data(
        make_documents_df(spark, enumerate(texts)), known=known_df
    )
    assert collect_identifiers(result_df) == {f"AC{n}0917" for n in range(8)}


def test_values_after_cue_words_act_as_seeds(spark):
    texts = [f'Token = "k{n}x900a1", sent as header k{n}x900a1' for n in range(6)] + [
        "header z77y3100",
        "page 100200",
    ]
    result_df = find_personal_data(
        make_documents_df(spark, enumerate(texts)), BootstrapConfig(rounds=1)
    )
    assert collect_identifiers(result_df) == {
        *(f"k{n}x900a1" for n in range(6)),
        "z77y3100",
    }


def test_cued_and_known_values_do_not_require_digits(spark):
    # These credentials are synthetic.
    expected = {
        "😀 password hunter2": ["hunter2"],
        "Token = aBcDeFgH9xYz; SECRET: 'qWeRtY'": ["aBcDeFgH9xYz", "qWeRtY"],
        "tried qWeRtY and hunter2, not hunter3": ["qWeRtY", "hunter2"],
        "AB-12 is not AB-123, says Zorblat": ["AB-12", "Zorblat"],
        "password: swordfish": ["swordfish"],
        "grilled swordfish, betoken it": [],
        "token x@y.zz, token k1x900a1, token Zorblat": ["k1x900a1", "Zorblat"],
    }
    known_df = spark.createDataFrame([("AB-12",), ("Zorblat",)], "value string")
    rows = records(
        find_personal_data(
            make_documents_df(spark, enumerate(expected)), known=known_df
        )
    )
    assert {
        row["text"]: [
            row["text"][start:end] for _, start, end in get_spans(row, "identifier")
        ]
        for row in rows
    } == expected


def test_redaction_replaces_spans_with_placeholders(spark):
    texts = ["😀 x@y.zz, or 10.0.0.1.", "to 1.2.3.4@x.yz", "nothing", None]
    result_df = find_personal_data(
        make_documents_df(spark, enumerate(texts)), BootstrapConfig(rounds=0)
    )
    rows = records(
        result_df.orderBy("doc_id").select(
            redact_spans(F.col("text"), F.col("spans")).alias("text")
        )
    )
    assert [row["text"] for row in rows] == [
        "😀 [EMAIL], or [IP].",
        "to [EMAIL]",
        "nothing",
        "",
    ]


def test_empty_input_returns_no_rows(spark):
    assert records(find_personal_data(make_documents_df(spark, []))) == []
