"""Test PII and secret detection against reference regexes. All addresses, numbers and keys here are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest

from cardlake.llm import pii, queries
from cardlake.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    read_ledger,
    scan_secrets,
)
from cardlake.session import create_local_df
from cardlake.storage import WorkTables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    numbered,
    generate_text,
    load_table_as_dict,
    make_docs_with_invalid_ids,
)


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_valid_card_number(text: str) -> bool:
    digits = extract_digits(text)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


ENTITIES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(float(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", lambda match: is_valid_card_number(match[0])),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match[0])) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def matches(text: str | None, rules: dict) -> list[tuple]:
    candidates = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in candidates if is_valid(match)
    ]


def by_start(spans: list[tuple]) -> list[tuple]:
    return sorted(spans, key=lambda span: span[1])


def generate_random_texts(fragments: list[str], count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=30)) for _ in range(count)]


def test_entity_spans_match_reference_regexes(spark):
    fragments = [
        "a",
        "@",
        ".",
        "b.c",
        "_",
        " ",
        "-",
        "+",
        "1",
        "25",
        "256",
        "1.2.",
        "(",
        "é😀",
        "4111 1111 1111 1111",
        "+1 555",
    ]
    long_texts = [
        "7" * 15_000,
        "a@" + "b." * 30_000 + "c",
        "1 " * 40_000,
        "é 10.0.0.1 " * 5000,
        "0" * 400 + ".1.2.3",
    ]
    texts = numbered(
        [
            *EDGE_CASE_TEXTS,
            *generate_random_texts(fragments, 1500),
            *long_texts,
            "a@b.com_x@c.org",
        ]
    )
    for row in pii.sanitize(
        make_docs_df(spark, texts), pii.DisclosureConfig(min_contexts=10**6)
    ).collect():
        assert sorted(row.spans) == sorted(matches(row.text, ENTITIES))
        assert row.spans or row.sanitized_text == (row.text or "")


def test_masks_entities_by_type_without_python_udfs(spark):
    texts = {
        1: "Ünï a@b.org, 😀 10.0.0.1.",
        2: "+4222222222222 and 4111-1111-1111-1111",
        3: "x" * 500_000,
    }
    sanitized_df = pii.sanitize(make_docs_df(spark, texts))
    assert {
        row.doc_id: row.sanitized_text for row in sanitized_df.collect()
    } == texts | {
        1: "Ünï [EMAIL], 😀 [IP].",
        2: "[PHONE] and [CARD]",
    }
    for df in (sanitized_df, pii.find_entity_mentions(make_docs_df(spark, texts), 100)):
        assert not re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )


@pytest.mark.parametrize("broader", [None, "a town", "Zorvath"])
def test_sanitizes_disclosing_terms_in_all_documents(spark, no_broadcast, broader):
    texts = {
        n: f"{generate_text(n, 5)} ask Zorvath of Quillby at z@q.example {generate_text(50 + n, 5)}"
        for n in range(8)
    }
    texts |= {8: "ZORVATH, not Zorvaths, left Quillby"} | {
        n: f"ask of at {generate_text(n, 20)}" for n in range(9, 200)
    }
    # Duplicates of one sentence are not independent evidence that its terms disclose the entity.
    texts |= dict.fromkeys(range(200, 210), "Pemberly wrote to p@q.example")
    taxonomy_df = broader and create_local_df(
        spark, [("quillby", broader)], "term string, broader string"
    )
    rows_by_id = {
        row.doc_id: row
        for row in pii.sanitize(
            make_docs_df(spark, texts), taxonomy=taxonomy_df
        ).collect()
    }
    expected_town = "a town" if broader == "a town" else "[REDACTED]"
    assert (
        f" ask [REDACTED] of {expected_town} at [EMAIL] "
        in rows_by_id[0].sanitized_text
    )
    assert (
        rows_by_id[8].sanitized_text
        == f"[REDACTED], not Zorvaths, left {expected_town}"
    )
    assert rows_by_id[8].spans == [("term", 0, 7), ("term", 28, 35)]
    assert rows_by_id[200].sanitized_text == "Pemberly wrote to [EMAIL]"
    assert not any(rows_by_id[n].spans for n in range(9, 200))


def test_disclosure_scores_match_brute_force_mutual_information(spark):
    rng = random.Random(0)
    words_by_doc = {
        n: [f"t{rng.randrange(1 + n % 40)}" for _ in range(6)] for n in range(300)
    }
    entity_by_doc = {n: f"p{n % 5}@q.example" for n in words_by_doc if n % 3}
    docs_df = make_docs_df(
        spark,
        {
            n: " ".join([*words_by_doc[n], entity_by_doc.get(n, "")])
            for n in words_by_doc
        },
    )
    expected = defaultdict(lambda: -math.inf)
    for entity in set(entity_by_doc.values()):
        entity_docs = [
            words_by_doc[n] for n in entity_by_doc if entity_by_doc[n] == entity
        ]
        for term in {word for words in entity_docs for word in words}:
            cooccurrences = [tuple(words) for words in entity_docs if term in words]
            if len(set(cooccurrences)) >= 3:
                lift = (
                    len(cooccurrences)
                    * len(words_by_doc)
                    / (
                        len(entity_docs)
                        * sum(term in words for words in words_by_doc.values())
                    )
                )
                expected[term] = max(
                    expected[term],
                    math.log(lift) / math.log(len(words_by_doc) / len(entity_docs)),
                )
    with WorkTables(spark, "disclosure") as work_tables:
        actual = pii.find_disclosing_terms(
            docs_df,
            pii.find_entity_mentions(docs_df, 100),
            pii.DisclosureConfig(alpha=5),
            work_tables,
        ).collect()
    assert dict(actual) == pytest.approx(
        {term: score for term, score in expected.items() if score >= 0.2}
    )
    assert 5 < len(actual) < len(expected)


def test_secret_spans_match_reference_regexes(spark, tmp_path):
    fragments = [
        "Token",
        "api_KEY",
        "ſecret",
        "=",
        ": ",
        "'",
        "AKIA",
        "Z9Z9Z9Z",
        "deadbeef",
        "0",
        " ",
        "é😀",
    ]
    texts = numbered(
        [
            *EDGE_CASE_TEXTS,
            *generate_random_texts(fragments, 1500),
            "é" * 300_000 + "f" * 300_000,
        ]
    )
    rows = scan_secrets(
        make_docs_df(spark, texts), f"{tmp_path}/ledger", BASE_RULES
    ).collect()
    assert {row.doc_id: row.spans for row in rows} == {
        doc_id: by_start(matches(text, SECRET_RULES)) for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_scans_only_new_blob_rule_pairs(spark, configured, tmp_path, broadcast):
    ledger_path = f"{tmp_path}/ledger"
    password_text = "x passwd=not-a-real-one"
    credential_url = "db://me:made-up@host"

    def run_scan(history: list[tuple], rules) -> tuple[dict, int]:
        with configured({"spark.sql.autoBroadcastJoinThreshold": broadcast}):
            findings_df = scan_secrets(
                create_local_df(spark, history, "path string, commit int, text string"),
                ledger_path,
                rules,
            )
        kinds = {
            (row.path, row.commit): [span.kind for span in row.spans]
            for row in findings_df.collect()
        }
        return kinds, sum(
            len(row.rules) for row in read_ledger(spark, ledger_path).collect()
        )

    history = [("a", 1, password_text), ("a", 2, "x"), ("copy", 2, password_text)]
    initial_kinds = {("a", 1): ["assign"], ("a", 2): [], ("copy", 2): ["assign"]}
    assert (
        run_scan(history, RULES)
        == run_scan(history, RULES)
        == (initial_kinds, 2 * len(RULES))
    )
    history += [("moved", 3, password_text), ("b", 3, credential_url)]
    assert run_scan(history, RULES) == (
        initial_kinds | {("moved", 3): ["assign"], ("b", 3): ["url_password"]},
        3 * len(RULES),
    )
    kinds, scan_count = run_scan(history, [SecretRule("assign", "^x$"), *RULES[1:]])
    assert (kinds["a", 1], kinds["a", 2], scan_count) == (
        [],
        ["assign"],
        3 * len(RULES) + 3,
    )


def test_handles_invalid_ids_column_collisions_and_empty_input(spark, tmp_path):
    docs_df = make_docs_with_invalid_ids(
        spark,
        "a@b.org 0123456789abcdef",
        "spans",
        "_notes",
        "_blob",
        "blob",
        "kind",
        "edits",
    )
    sanitized_rows = pii.sanitize(docs_df).collect()
    assert sorted((row.doc_id, row.spans, row.kind) for row in sanitized_rows) == [
        (doc_id, [("email", 0, 7)], "extra") for doc_id in (1, 2)
    ]
    scanned_rows = scan_secrets(docs_df, f"{tmp_path}/ledger").collect()
    assert (
        sorted((len(row.spans), row["_blob"]) for row in scanned_rows)
        == [(0, "extra")] * 2 + [(1, "extra")] * 4
    )
    assert (
        pii.sanitize(make_docs_df(spark, {})).collect()
        == scan_secrets(make_docs_df(spark, {}), f"{tmp_path}/new").collect()
        == []
    )


@pytest.mark.parametrize(
    ("query", "kinds", "order"),
    [
        (queries.personal_data, ENTITIES, list),
        (queries.secret_findings, SECRET_RULES, by_start),
    ],
)
def test_queries_match_reference_on_supplied_documents(
    spark, supplied_dir, query, kinds, order
):
    texts = load_table_as_dict(supplied_dir)
    rows = query(spark, supplied_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = order(matches(texts[row.doc_id], kinds))
        span_strings = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in kinds]
        assert list(row[1:-1]) == [
            *counts,
            hashlib.sha256(",".join(span_strings).encode()).hexdigest(),
        ]
        assert set(span_strings) <= set(row.spans.split(",")) and (
            span_strings or not row.spans
        )


def test_term_counts_are_aggregated_before_candidate_join(spark, monkeypatch):
    docs_df = create_local_df(
        spark,
        [(n, f"ask ida{n} at ida@example.org") for n in range(4)],
        "doc_id long, text string",
    )
    plans, original_table = [], WorkTables.table

    def capture_plan(work_tables, df):
        plans.append((df.columns, df._jdf.queryExecution().optimizedPlan().toString()))
        return original_table(work_tables, df)

    monkeypatch.setattr(WorkTables, "table", capture_plan)
    with WorkTables(spark, "terms") as work_tables:
        pii.find_disclosing_terms(
            docs_df,
            pii.find_entity_mentions(docs_df, 100),
            pii.DisclosureConfig(),
            work_tables,
        )
    (plan,) = (
        plan for columns, plan in plans if columns == [pii.TERM_KIND, "with_term"]
    )
    assert plan.index("Join") < plan.index("count(1)")
