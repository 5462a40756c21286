import random
import re
from collections import Counter, defaultdict

from clickyield.llm.line_templates import (
    TemplateSettings,
    drop_template_lines,
    recurring_lines,
    strip_template_lines,
)
from tests.comparing import collect_sorted_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    assert_columns_untouched,
    documents,
    sort_rows,
    prose,
    split_words,
)


def reference_strip_templates(rows, settings):
    def tokenize(line):
        return tuple(
            "<*>" if re.search("[0-9]", word) else word for word in split_words(line)
        )

    def is_mostly_fixed(line):
        return len(line) - line.count("<*>") >= settings.min_fixed_share * len(line)

    texts_by_line = defaultdict(set)
    support = Counter()
    templates = defaultdict(set)
    texts_by_template = defaultdict(set)
    for text in {text for _, text in rows if text}:
        for line in text.split("\n"):
            texts_by_line[tokenize(line)].add(text)
            if not is_mostly_fixed(tokenize(line)):
                texts_by_template[tuple(split_words(line))].add(text)
    depths = [
        sorted([*settings.leading_tokens, int(n * settings.leading_share)])[1]
        for n in range(999)
    ]
    branches = {
        line: (len(line), line[: settings.leading_tokens[0]]) for line in texts_by_line
    }
    for line, texts in texts_by_line.items():
        support.update(
            {(branches[line], *field): len(texts) for field in enumerate(line)}
        )

    def mask_rare_tokens(line, node, min_share):
        counts = [support[node, *field] for field in enumerate(line)]
        min_support = max(
            [settings.min_documents, *[min_share * count for count in counts[:1]]]
        )
        return tuple(
            token if count >= min_support else "<*>"
            for token, count in zip(line, counts)
        )

    leaves = {
        line: (branch, mask_rare_tokens(line, branch, 0)[: depths[len(line)]])
        for line, branch in branches.items()
    }
    for line, texts in texts_by_line.items():
        support.update(
            {(leaves[line], *field): len(texts) for field in enumerate(line)}
        )
    for line in filter(None, texts_by_line):
        if is_mostly_fixed(line) or any(map(str.isalpha, "".join(line))):
            templates[line].add(line)
        for node in (branches[line], leaves[line]):
            template = mask_rare_tokens(line, node, settings.min_token_share)
            n_fixed = len(line) - template.count("<*>")
            if is_mostly_fixed(template) and n_fixed >= settings.min_fixed_tokens:
                templates[line].add(template)
        for template in templates[line]:
            texts_by_template[template] |= texts_by_line[line]

    def is_recurring(template):
        length = len(template) - (
            0 if is_mostly_fixed(template) else template.count("<*>")
        )
        thresholds = dict(enumerate(settings.min_documents_if_short, 1))
        return len(texts_by_template[template]) >= thresholds.get(
            length, settings.min_documents
        )

    def should_drop(line):
        return any(
            map(is_recurring, [*templates[tokenize(line)], tuple(split_words(line))])
        )

    def strip_lines(text):
        lines = text.split("\n")
        retained_lines = [line for line in lines if not should_drop(line)]
        return "\n".join(retained_lines), len(lines) - len(retained_lines)

    return sort_rows(
        (doc_id, *(strip_lines(text) if text else (text, 0))) for doc_id, text in rows
    )


def test_strip_template_lines_matches_reference_implementation(strained):
    rng = random.Random(0)

    def generate_line():
        words = rng.choices(
            ["a", "b", "c", "d", "e1"], [9, 3, 1, 1, 1], k=rng.randrange(9)
        )
        words *= rng.choice([1, 1, 1, 5])
        return rng.choice([" ", " ", "\t", "  "]).join(words) + rng.choice(
            ["", "", " ", "\r"]
        )

    rows = [
        (n, "\n".join(generate_line() for _ in range(rng.randint(1, 5))))
        for n in range(450)
    ]
    rows += EDGE_CASE_ROWS
    actual = collect_sorted_rows(strip_template_lines(documents(strained, rows)))
    assert actual == reference_strip_templates(rows, TemplateSettings())
    assert 50 < sum(n_dropped for _, _, n_dropped in actual) < 400


def test_masks_variable_fields_and_ignores_other_lines_in_same_leaf(spark):
    def make_byline(n):
        return f"Posted by {VOCABULARY[n]} on {n}/3/2020 in the open forum"

    same_prefix_line = "Posted by nobody who ever came to this place"
    rows = [(n, f"{prose(n)}\n{make_byline(n)}\n\n{prose(-n - 99)}") for n in range(6)]
    rows.append((6, same_prefix_line))
    recurring_df = recurring_lines(documents(spark, rows)).select(
        "template", "line_no", "n_texts"
    )
    assert (
        collect_sorted_rows(recurring_df)
        == [("Posted by <*> on <*> in the open forum", 1, 6)] * 6
    )


def test_detects_long_templates_with_variable_third_token(spark):
    unique_bylines = [f"Posted by {name} {prose(500, 27)}" for name in VOCABULARY[:6]]
    frequent_and_rare_names = [*VOCABULARY[:5] * 5, VOCABULARY[5]]
    mixed_bylines = [
        f"Written by {name} {prose(501, 27)}" for name in frequent_and_rare_names
    ]
    minority_bylines = [f"In the {name} {prose(502, 27)}" for name in VOCABULARY[:6]]
    same_prefix_rows = [(100 + n, f"In the {prose(600 + n, 28)}") for n in range(40)]
    bylines = list(enumerate([*unique_bylines, *mixed_bylines, *minority_bylines]))
    rows = [(n, f"{byline}\n{prose(n)}") for n, byline in bylines]
    stripped_df = drop_template_lines(documents(spark, rows + same_prefix_rows))
    assert (
        collect_sorted_rows(stripped_df.select("doc_id", "text"))
        == [(n, prose(n)) for n, _ in bylines] + same_prefix_rows
    )


def test_preserves_exact_duplicates_and_drops_boilerplate_only_documents(spark):
    boilerplate = "All rights are reserved."
    duplicates = [(n, prose(0)) for n in range(20)]
    rows = [
        *duplicates,
        *[(n, f"{boilerplate}\n{prose(n)}") for n in range(20, 24)],
        (24, boilerplate),
        *EDGE_CASE_ROWS,
    ]
    input_df = documents(spark, rows)
    stripped_df = drop_template_lines(input_df)
    expected = [*duplicates, *[(n, prose(n)) for n in range(20, 24)], *EDGE_CASE_ROWS]
    assert collect_sorted_rows(stripped_df.select("doc_id", "text")) == sort_rows(
        expected
    )
    assert_columns_untouched(stripped_df, input_df)


def test_drops_short_lines_that_reach_frequency_threshold(spark):
    doc_counts = {
        "Advertisement": 50,
        "Read more": 15,
        "Yes.": 49,
        "Not so.": 14,
        " ": 50,
    }

    def make_text(n, lines):
        return "\n".join([prose(n), *[line for line in lines if n < doc_counts[line]]])

    stripped_df = drop_template_lines(
        documents(spark, [(n, make_text(n, doc_counts)) for n in range(50)])
    )
    expected = [(n, make_text(n, ["Yes.", "Not so.", " "])) for n in range(50)]
    assert collect_sorted_rows(stripped_df.select("doc_id", "text")) == expected


def test_drops_numeric_boilerplate_and_keeps_distinct_numeric_lines(spark):
    def make_boilerplate(n):
        # The phone numbers are synthetic.
        return [
            f"Updated 2020-01-{n} 10:{n}",
            *["+00 555 0100", "Tel. 555 0101"] * (n < 5),
        ]

    bodies = [(n, f"{prose(n)}\n{n} {n + 1} {n + 2}\n{n} | {n + 3}") for n in range(50)]
    rows = [(n, "\n".join([body, *make_boilerplate(n)])) for n, body in bodies]
    assert (
        collect_sorted_rows(
            drop_template_lines(documents(spark, rows)).select("doc_id", "text")
        )
        == bodies
    )


def test_keeps_infrequent_long_passage_only_in_first_document_and_its_duplicates(
    strained,
):
    passage = prose(800, 50)
    other_passage = prose(801, 150)
    sentence = prose(802, 12)
    first = f"{prose(1)}\n{passage}\n{sentence}"
    second = f"{prose(2)}\n{sentence}\n{other_passage}"
    rows = [
        (7, f"{passage}\n{second}"),
        (3, first),
        (9, first),
        (None, f"{prose(3)}\n{other_passage}"),
    ]
    actual = collect_sorted_rows(
        strip_template_lines(documents(strained, [*rows, (8, passage)]))
    )
    assert actual == [
        (None, prose(3), 1),
        (3, first, 0),
        (7, second, 1),
        (8, "", 1),
        (9, first, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(strip_template_lines(documents(spark, []))) == []
