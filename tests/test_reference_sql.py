"""Jobs compared with their DuckDB reference SQL over the given tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from shelfjoin.plans import catalog, delivery, linkage, matching, quality, reference_sql

JOBS = {
    "exact_match": linkage.exact_match, "fuzzy_match": linkage.fuzzy_match,
    "confirm_authors": linkage.confirm_authors, "build_match_ledger": linkage.build_match_ledger,
    "integrate_catalogs": catalog.integrate_catalogs, "top_rated": catalog.top_rated,
    "completeness": catalog.completeness, "unmatched_l1": linkage.unmatched_l1,
    "unmatched_l2": linkage.unmatched_l2, "match_funnel": linkage.match_funnel,
    "author_rule_overlap": linkage.author_rule_overlap, "rating_averages": catalog.rating_averages,
    "orphan_ratings": catalog.orphan_ratings, "attach_ratings": catalog.attach_ratings,
    "rating_coverage": catalog.rating_coverage, "top_rated_shared_books": catalog.top_rated_shared_books,
    "book_rating_stats": catalog.book_rating_stats, "rating_domain": catalog.rating_domain,
    "numeric_ratings": catalog.numeric_ratings, "rating_for_isbn": catalog.rating_for_isbn,
    "lookup_isbn": catalog.lookup_isbn, "join_raw_title": linkage.join_raw_title,
    "count_key_matches": linkage.count_key_matches, "prepare_side": linkage.prepare_side,
    "mark_matched": linkage.mark_matched, "inherit_confirmation": linkage.inherit_confirmation,
    "duplicate_titles": quality.duplicate_titles, "distinct_formats": quality.distinct_formats,
    "valid_dates": quality.valid_dates, "drop_incomplete": quality.drop_incomplete,
    "row_slice": quality.row_slice, "lookup_title": quality.lookup_title,
    "profile_table": quality.profile_table, "save_stage": catalog.save_stage,
    "isbn_variants": catalog.isbn_variants,
    "best_fuzzy_match": linkage.best_fuzzy_match, "next_batch": matching.next_batch,
    "match_batch": matching.match_batch, "unmatched_in_batch": matching.unmatched_in_batch,
    "best_exact_match": linkage.best_exact_match, "title_keys": linkage.title_keys,
    "join_lower_title": linkage.join_lower_title, "join_no_punct_title": linkage.join_no_punct_title,
    "longest_isbn": linkage.longest_isbn, "author_disagreements": linkage.author_disagreements,
    "fuzzy_title_author_match": linkage.fuzzy_title_author_match,
    "sample_fuzzy_match": linkage.sample_fuzzy_match, "check_keys": linkage.check_keys,
    "profile_values": quality.profile_values, "profile_columns": quality.profile_columns,
    "frame_info": quality.frame_info, "format_counts": quality.format_counts,
    "fix_swapped": quality.fix_swapped, "flag_lines": delivery.flag_lines,
    "stream_flag_lines": delivery.stream_flag_lines, "quarantine_lines": delivery.quarantine_lines,
    "pad_trailing_date": delivery.pad_trailing_date, "read_lines": delivery.read_lines,
    "write_lines": delivery.write_lines, "split_halves": quality.split_halves,
    "concat_parts": quality.concat_parts, "write_csv_roundtrip": quality.write_csv_roundtrip,
    "stream_rating_averages": delivery.stream_rating_averages,
    "confirm_authors_reverse": linkage.confirm_authors_reverse, "profile_catalog": catalog.profile_catalog,
    "catalog_with_rejected": catalog.catalog_with_rejected,
    "project_to": catalog.project_to, "profile_ratings": catalog.profile_ratings,
    "merge_works": catalog.merge_works, "catalog_changes": catalog.catalog_changes,
    "ratings_by_edition": catalog.ratings_by_edition, "similar_books": catalog.similar_books,
    "catalog_trends": catalog.catalog_trends,
}


def _canon(rows):
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        return v
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    root = os.path.join(data_root, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"{root} is missing")
    con = duckdb.connect()
    for t in ["l1_books", "l2_books", "l2_ratings", "l1_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return root, con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference_sql(spark, tables, name):
    root, con = tables
    expected = con.execute(reference_sql.BY_QUERY[name]).fetchall()
    got = [tuple(r) for r in JOBS[name](spark, root).collect()]
    assert _canon(got) == _canon(expected)
