from random import Random

import pytest

from reelgauge.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tests.llm.support import (
    DOC_SCHEMA,
    apply_random_edits,
    tokenize_words,
    generate_text,
    shingles,
)
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id bigint, text string"


def find_contamination_brute_force(docs, items):
    for item_id, item in items:
        width = min(len(tokenize_words(item)), 5)
        item_shingles = shingles(tokenize_words(item), width)
        for doc_id, text in docs if width else ():
            n_shared = len(item_shingles & shingles(tokenize_words(text), width))
            if 5 * n_shared >= 4 * len(item_shingles):
                yield doc_id, item_id, n_shared / len(item_shingles)


@pytest.mark.parametrize("is_huge", [False, True])
def test_contamination_matches_brute_force(frame, request, is_huge):
    if is_huge:
        request.getfixturevalue("at_scale")
    random = Random(7)
    items = list(
        enumerate(
            generate_text(random, n) for n in (1, 3, 5, 9, 14, 20, 36, 37, 70, 300)
        )
    )
    texts = [None, "", "w1"]
    for _, item in items:
        words = item.split()
        for n_dropped in range(0, len(words) // 4 + 2, len(words) // 20 + 1):
            texts.append(
                f"{generate_text(random, 200)} {', '.join(words[n_dropped:]).upper()}."
            )
        texts += [
            item,
            apply_random_edits(random, f"{item} {generate_text(random, 3)}", 1),
        ]
    items += [(20, None), (21, "?!"), (22, items[4][1])]
    docs = list(enumerate(texts))
    result = find_contamination(frame(DOC_SCHEMA, docs), frame(ITEM_SCHEMA, items))
    expected = list(find_contamination_brute_force(docs, items))
    assert 0.8 in {containment for *_, containment in expected}
    assert_same_rows(
        result.select("doc_key.doc_id", "item_id", "containment"), expected
    )


def test_handles_edge_case_rows_and_column_collisions(frame):
    random = Random(8)
    item = generate_text(random, 12)
    long_text = generate_text(random, 200_000)
    items = frame(
        f"{ITEM_SCHEMA}, words int", [(None, item, 0), (4, item, 0), (4, item, 0)]
    )
    rows = [
        (1, f"{long_text} {item}"),
        (1, long_text),
        (None, item),
        (2, item),
        (2, item),
        (3, None),
    ]
    docs = frame(f"{DOC_SCHEMA}, item_id int", [(*row, 9) for row in rows])
    flagged = (True, 1.0, [None, 4])
    clean = (False, 0.0, [])
    assert_same_rows(
        flag_contaminated(docs, items),
        [
            (1, *flagged),
            (1, *clean),
            (None, *flagged),
            (2, *flagged),
            (2, *flagged),
            (3, *clean),
        ],
    )
    assert_same_rows(drop_contaminated(docs, items), [(1, long_text, 9), (3, None, 9)])


def test_empty_tables_have_no_contamination(frame):
    assert (
        drop_contaminated(
            frame(DOC_SCHEMA, [(1, "a b")]), frame(ITEM_SCHEMA, [])
        ).count()
        == 1
    )
    assert flag_contaminated(
        frame(DOC_SCHEMA, []), frame(ITEM_SCHEMA, [(1, "a b")])
    ).isEmpty()
