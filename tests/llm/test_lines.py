"""Tests for fuzzy line deduplication against a brute-force all-pairs reference."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import duckdb
import pytest
import regex
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, split

from classreel.llm import line_sketches, lines, queries
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    bitwise_majority,
    create_documents_df,
    replace_word,
    reference_components,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows, to_sorted_tuples


def normalize_line(line, min_similarity):
    form = " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))
    zeroed, n_digits = regex.subn("[0-9]", "0", form)
    return zeroed if n_digits <= len(form) * (1 - min_similarity) + 1e-9 else form


def digits_to_letters(number):
    return "".join(chr(ord("a") + int(digit)) for digit in str(number))


def fingerprint_of(form):
    return bitwise_majority(
        [xxhash.xxh64_intdigest(word.encode(), 42) for word in set(form.split(" "))]
    )


def edit_similarity(left, right):
    """Compute Levenshtein similarity. DuckDB counts byte edits, so each character is first mapped to a unique byte."""
    char_to_byte = {ord(char): i + 1 for i, char in enumerate(set(left + right))}
    texts = [left.translate(char_to_byte), right.translate(char_to_byte)]
    return 1 - duckdb.cursor().execute("SELECT levenshtein(?, ?)", texts).fetchone()[
        0
    ] / max(len(left), len(right))


def similar_pairs(forms, min_similarity):
    """Return all pairs meeting the edit similarity threshold. An edit affects at most three trigrams, which prunes most others."""
    trigram_counts = {
        form: Counter(form[i : i + 3] for i in range(len(form) - 2)) for form in forms
    }
    trigrams = {
        form: {f"{gram}{n}" for gram in counts for n in range(counts[gram])}
        for form, counts in trigram_counts.items()
    }

    def is_candidate(left, right):
        max_length = max(len(left), len(right))
        max_edits = int(max_length * (1 - min_similarity) + 1e-9)
        return (
            abs(len(left) - len(right)) <= max_edits
            and len(trigrams[left] & trigrams[right]) >= max_length - 2 - 3 * max_edits
        )

    pairs = [pair for pair in combinations(forms, 2) if is_candidate(*pair)]
    with ThreadPoolExecutor() as pool:
        scores = pool.map(lambda pair: edit_similarity(*pair), pairs)
    return [
        pair for pair, score in zip(pairs, scores) if score >= min_similarity - 1e-12
    ]


def brute_force(rows, min_similarity=0.8):
    distinct_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0]))
    forms_by_row = {
        row: [
            normalize_line(line, min_similarity) for line in (row[1] or "").split("\n")
        ]
        for row in distinct_rows
    }
    nonempty_forms = {form for forms in forms_by_row.values() for form in forms if form}
    components = reference_components(
        nonempty_forms, similar_pairs(nonempty_forms, min_similarity)
    )
    seen, results = set(), {}
    for (doc_id, text), forms in forms_by_row.items():
        retained_lines = []
        for line, form in zip((text or "").split("\n"), forms):
            if form not in seen:
                retained_lines.append(line)
                seen |= components.get(form, set())
        results[doc_id, text] = (
            doc_id,
            len(forms) if text else 0,
            len(forms) - len(retained_lines),
            text and "\n".join(retained_lines),
        )
    return [results[row] for row in rows]


def test_line_dedup_matches_brute_force(spark, corpus):
    assert_same_rows(
        queries.line_dedup(spark, corpus),
        brute_force(read_rows(corpus, "documents", "doc_id", "text")),
    )


def test_removes_similar_lines_regardless_of_fingerprint_distance(spark):
    pairs = [
        ("house", "mouse"),
        ("home", "homes"),
        ("newsletter", "newslettre"),
        ("山川草木花鳥風月雪雲", "山川草本花鳥風月雨雲"),
    ]
    for seed, n_words in enumerate([12, 20, 40, 80, 160]):
        first, second, third = (generate_text(10 * seed + n, n_words) for n in range(3))
        replaced = (
            "new" if i % 8 == 7 else word for i, word in enumerate(second.split())
        )
        misspelled = (
            f"x{word}" if i % 4 == 0 else word for i, word in enumerate(third.split())
        )
        pairs += [
            (first, replace_word(first, 3, "other")),
            (second, " ".join(replaced)),
            (third, " ".join(misspelled)),
        ]
    texts = ["\n".join(doc_lines) for doc_lines in zip(*pairs)]
    expected = brute_force(list(enumerate(texts)))
    assert [text for *_, text in expected] == [texts[0], ""]
    report = lines.line_report(create_documents_df(spark, texts))
    assert_same_rows(
        report.withColumn("removed_lines", F.size("removed_lines")), expected
    )


def test_large_clusters_of_near_duplicates_and_reordered_words_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(lines, "PIECE_LINES", 4)
    rng, line = random.Random(1), generate_text(1, 70)
    permutations = [line, *(" ".join(rng.sample(line.split(), 70)) for _ in range(3))]
    texts = [
        replace_word(
            rng.choice(permutations), rng.randrange(70), f"w{digits_to_letters(n)}"
        )
        for n in range(120)
    ]
    texts += [replace_word(text, rng.randrange(70), "two words") for text in texts[:40]]
    report = lines.line_report(create_documents_df(spark, texts)).withColumn(
        "removed_lines", F.size("removed_lines")
    )
    expected = brute_force(list(enumerate(texts)))
    assert 4 <= sum(bool(text) for *_, text in expected) < 100
    assert_same_rows(report, expected)


def test_sliced_search_finds_all_edges_and_drops_intermediate_tables(
    spark, monkeypatch, scratch_rows
):
    original_slices, slice_counts = lines._slices, {}

    def split_in_two(key, load, capacity):
        slices = original_slices(key, load, ((load or 1) + 1) // 2)
        slice_counts[key] = max(slice_counts.get(key, 0), len(slices))
        return slices

    monkeypatch.setattr(lines, "_slices", split_in_two)
    monkeypatch.setattr(
        lines,
        "_neighbours",
        lambda _, df: df.selectExpr("line source", "line target").limit(0),
    )
    texts = [
        replace_word(generate_text(n % 3, 40), n, f"w{digits_to_letters(n)}")
        for n in range(12)
    ]
    report = lines.line_report(create_documents_df(spark, texts)).withColumn(
        "removed_lines", F.size("removed_lines")
    )
    assert_same_rows(report, brute_force(list(enumerate(texts))))
    assert list(slice_counts.values()) == [2, 2, 2]
    assert [
        (name.rpartition("-")[0], n_rows) for name, n_rows in scratch_rows().items()
    ] == [("removed-lines", 9)]


def test_preserves_columns_and_drops_only_documents_that_lose_all_words(spark):
    texts = [
        "Home | About\n\nfirst\nhome, about",
        "HOME about\r\n---\nsecond",
        "first!\n***",
        "***",
        None,
    ]
    cleaned = lines.remove_repeated_lines(create_documents_df(spark, texts)).toArrow()
    expected = [
        (0, "Home | About\n\nfirst", 19),
        (1, "---\nsecond", 10),
        (3, "***", 3),
        (4, None, None),
    ]
    assert_same_rows(cleaned.select(["doc_id", "text", "n_chars"]), expected)
    assert set(to_sorted_tuples(cleaned.select(CONFLICTING_COLUMNS))) == {
        tuple(f"own {name}" for name in CONFLICTING_COLUMNS)
    }


@pytest.mark.parametrize(("least", "removed"), [(0.8, [0, 2]), (1.0, [])])
def test_removes_boilerplate_with_different_numbers_but_keeps_numeric_lines(
    spark, least, removed
):
    texts = [
        "Copyright 2019 Example Press\n1999 12.5 408\nPage 3 of 9\nTotal: 1250",
        "Copyright 2024 Example Press\n2001 77.3 961\nPage 4 of 7\nTotal: 9381",
    ]
    report = lines.line_report(create_documents_df(spark, texts), min_similarity=least)
    assert_same_rows(report.select("doc_id", "removed_lines"), [(0, []), (1, removed)])


def test_tokenizes_any_script_and_very_long_lines(spark):
    texts = ["", " ,, ", "  Ünï  cöde\tДА-нет\u00a0字 e\u0301 ½", "дом and " * 100_000]
    tokenized = create_documents_df(spark, texts).select(
        "doc_id", lines.line_words(col("text"), 0.8)
    )
    assert [list(words) for _, words in to_sorted_tuples(tokenized)] == [
        normalize_line(text, 0.8).split() for text in texts
    ]


def test_fingerprints_match_reference_at_every_counter_width(spark):
    sizes = (1, 2, 6, 7, 8, 13, 14, 15, 253, 254, 255, 65_534, 65_535)
    forms = [" ".join(f"w{n}" for n in range(size)) for size in sizes]
    fingerprints = lines.compute_simhashes(
        create_documents_df(spark, forms).select(
            "doc_id", split("text", " ").alias("words")
        )
    )
    assert [
        fingerprint % 2**64 for _, fingerprint in to_sorted_tuples(fingerprints)
    ] == list(map(fingerprint_of, forms))


@pytest.mark.parametrize("least", [0.5, 0.8, 1.0])
def test_similarity_fast_paths_match_levenshtein(spark, least):
    rng = random.Random(2)
    pairs = [
        [rng.choices(["a", "ab", "b", "éb"], k=rng.randint(1, 6)) for _ in range(2)]
        for _ in range(600)
    ]
    df = spark.createDataFrame(pairs, "one array<string>, other array<string>")
    for left, right, is_similar in to_sorted_tuples(
        df.withColumn("verdict", lines.are_similar(df.one, df.other, least))
    ):
        assert is_similar == (
            edit_similarity(" ".join(left), " ".join(right)) >= least - 1e-12
        ), (left, right)


def test_sectioned_comparison_matches_levenshtein(spark, monkeypatch):
    monkeypatch.setattr(lines, "_SECTION_WORDS", (1, 4, 16))
    rng, pairs = random.Random(3), []
    for seed in range(300):
        words = generate_text(seed, rng.randint(4, 120)).split()
        index = rng.randrange(len(words))
        inserted = generate_text(-seed, rng.randrange(len(words) // 2)).split()
        pairs.append(
            (
                words,
                [
                    "first",
                    *words[:index],
                    *inserted,
                    *words[index + rng.randrange(4) :],
                    "last",
                ],
            )
        )
    df = spark.createDataFrame(pairs, "one array<string>, other array<string>")
    results = to_sorted_tuples(
        df.withColumn("verdict", lines.are_similar(df.one, df.other, 0.8))
    )
    assert 50 < sum(is_similar for *_, is_similar in results) < 250
    for left, right, is_similar in results:
        assert is_similar == (
            edit_similarity(" ".join(left), " ".join(right)) >= 0.8 - 1e-12
        ), (left, right)


def evaluate_similar_forms(spark, pairs, min_similarity):
    df = spark.createDataFrame(pairs, "one string, other string")
    return to_sorted_tuples(
        df.withColumn(
            "verdict", lines._are_forms_similar(df.one, df.other, min_similarity)
        )
    )


def test_partially_overlapping_lines_are_pruned_before_full_edit_distance(
    spark, monkeypatch
):
    # Stub the full edit distance to 0, so any pair that is not pruned counts as similar.
    monkeypatch.setattr(F, "call_function", lambda *_: lit(0))
    pairs = [
        (
            "quick brown foxes all rights reserved by us",
            "my little garden all rights reserved by law",
        )
    ]
    for n_words in (60, 600):
        passage, left, right = (
            normalize_line(generate_text(n_words + n, n_words), 0.8) for n in range(3)
        )
        pairs.append((f"{left} {passage} left", f"{right} {passage} right"))
    pairs += [(left[::-1], right[::-1]) for left, right in pairs]
    assert [
        is_similar for *_, is_similar in evaluate_similar_forms(spark, pairs, 0.8)
    ] == [False] * len(pairs)


@pytest.mark.parametrize("least", [0.7, 0.8, 0.95])
def test_similarity_matches_levenshtein_for_edits_concentrated_at_one_end(spark, least):
    # Synthetic data: random letters, with roughly the maximum allowed substitutions or deletions at one end.
    rng, pairs = random.Random(6), []
    for n_words in [*range(2, 120), 700, 701, 702]:
        left = " ".join(
            "".join(rng.choices("abcdé字𝔘", k=rng.randint(1, 5)))
            for _ in range(n_words)
        )
        n_edits = max(int(len(left) * (1 - least)) + rng.randint(-1, 2), 0)
        right = "x" * rng.randint(1, n_edits or 1) + left[n_edits:]
        pairs += [(left, right), (right[::-1], left[::-1])]
    results = evaluate_similar_forms(spark, pairs, least)
    assert 60 < sum(is_similar for *_, is_similar in results) < 180
    for left, right, is_similar in results:
        assert is_similar == (edit_similarity(left, right) >= least - 1e-12), (
            left,
            right,
        )


def test_very_long_line_matches_copy_with_added_prefix_and_suffix(spark):
    line = generate_text(4, 100_000)
    report = lines.line_report(
        create_documents_df(spark, [line, f"ne ri so {line} lu"])
    )
    assert_same_rows(report.select("doc_id", "removed_lines"), [(0, []), (1, [0])])


@pytest.mark.parametrize("n_forms", [0, 10**6, 10**11])
def test_block_masks_are_selective_and_cover_all_close_fingerprints(n_forms):
    masks = [mask % 2**64 for mask in lines.block_masks(n_forms, 3)]
    assert all(2 ** mask.bit_count() > n_forms for mask in masks)
    for flipped_bits in combinations(range(64), 3):
        assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)


def test_lines_are_normalized_only_once(spark, monkeypatch):
    line_words, calls = lines.line_words, []
    monkeypatch.setattr(
        lines, "line_words", lambda *args: calls.append(args) or line_words(*args)
    )
    report = lines.line_report(
        create_documents_df(
            spark,
            [
                generate_text(1, 30),
                replace_word(generate_text(1, 30), 3, "other"),
                generate_text(2, 30),
            ],
        )
    )
    assert_same_rows(
        report.select("doc_id", "removed_lines"), [(0, []), (1, [0]), (2, [])]
    )
    assert len(calls) == 1


def test_tiling_skewed_buckets_preserves_every_edge_in_chain(spark, monkeypatch):
    monkeypatch.setattr(lines, "CROWD_LINES", 3)
    monkeypatch.setattr(lines, "PIECE_LINES", 2)
    monkeypatch.setattr(
        lines,
        "_neighbours",
        lambda _, df: df.selectExpr("line source", "line target").limit(0),
    )
    # Synthetic data: each line is similar only to the previous and next lines.
    letters = "".join(chr(0x4E00 + n) for n in range(400))
    report = lines.line_report(
        create_documents_df(spark, [letters[8 * n : 8 * n + 120] for n in range(30)])
    )
    assert_same_rows(
        report.select("doc_id", "removed_lines"),
        [(n, [0] if n else []) for n in range(30)],
    )


def test_sketch_stores_lowest_byte_of_each_minhash(spark):
    def reference_sketch(text, width):
        padded = text.center(len(text) + 2 * (width - 1))
        shingles = [
            padded[start : start + width].encode("utf-32-be")
            for start in range(len(text) + width - 1)
        ]
        hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
        xor_masks = enumerate(random.Random(i).getrandbits(28) for i in range(64))
        return bytes(
            min((value >> i % 37 ^ mask) % 2**28 for value in hashes) % 256
            for i, mask in xor_masks
        )

    texts = [
        "a",
        "山川 é𝔘",
        *(
            generate_text(size, 300)[:size]
            for size in (21, 22, 23, 24, 45, 46, 210, 900)
        ),
    ]
    sketches = line_sketches.compute_sketches(
        spark.createDataFrame(enumerate(texts), "form long, text string"), 0.8
    )
    rows = to_sorted_tuples(
        sketches.select("form", "width", *line_sketches.SKETCH_FIELDS)
    )
    assert {form for form, *_ in rows} == set(range(len(texts)))
    for form, width, *fields in rows:
        assert b"".join(
            field.to_bytes(8, "little", signed=True) for field in fields
        ) == reference_sketch(texts[form], width)


def test_sketch_codegen_stays_within_jit_method_size_limit(
    spark, odd_docs, configure, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    line_sketches.compute_sketches(
        odd_docs.selectExpr("doc_id AS form", "text"), 0.8
    ).explain("codegen")
    sizes = [
        int(size)
        for size in regex.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    ]
    assert 0 < min(sizes) <= max(sizes) <= 8_000


def test_normalization_is_identical_with_and_without_tokenization(spark):
    # Synthetic data: random sequences of letters, digits, whitespace and punctuation.
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("aabbcDÉİ字    ,.\t019", k=rng.randrange(16)))
        for _ in range(500)
    ]
    normalized = lines._extract_normalized_lines(
        create_documents_df(spark, texts), 0.8
    ).select("line.doc.doc_id", "text")
    assert_same_rows(
        normalized, [(n, normalize_line(text, 0.8)) for n, text in enumerate(texts)]
    )


def test_oversized_buckets_fall_back_to_sort_merge_join_with_same_result(
    spark, monkeypatch, working_tables
):
    texts = [
        replace_word(generate_text(n % 3, 40), n, f"w{digits_to_letters(n)}")
        for n in range(12)
    ]
    profiles, sizes = lines._build_profiles(
        lines._extract_normalized_lines(create_documents_df(spark, texts), 0.8), 0.8
    )

    def find_candidates():
        working_tables.clear()
        members = lines._union_all(
            lines._find_candidate_buckets(profiles, len(texts), sizes, 3, 0.8)
        ).toArrow()
        return members, ["ShuffledHashJoin" in plan for plan, _ in working_tables]

    hash_join_result, uses_hash_join = find_candidates()
    # Short-line postings (between the block and band stages) are not counted, so they always use a sort-merge join.
    assert uses_hash_join == [True, False, True]
    monkeypatch.setattr(lines, "TASK_ROWS", 1)
    sort_merge_result, uses_hash_join = find_candidates()
    assert uses_hash_join == [False, False, False]
    assert len(hash_join_result) > len(texts)
    assert_same_rows(hash_join_result, sort_merge_result)
