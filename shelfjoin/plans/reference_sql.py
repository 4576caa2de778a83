"""Reference SQL for DuckDB stating what the jobs return, used as tests.

Each constant is one DuckDB query over views named after the source tables
(``l1_books``, ``l2_books``, ``l2_ratings``).  They compute the same results
the straightforward way, with cross joins for the similarity stages, so
they are only meant for small test tables.
"""

from __future__ import annotations


def _trg(x: str) -> str:
    # Word trigram set of a text, as in the trigram similarity definition.
    return (f"list_distinct(flatten(list_transform(regexp_extract_all(lower({x}), '[\\pL\\pN]+'), "
            f"lambda w: list_transform(range(1, length(w) + 2), lambda i: substr('  ' || w || ' ', i, 3)))))")


def _sim(a: str, b: str) -> str:
    return (f"(CASE WHEN {a} IS NULL OR {b} IS NULL THEN NULL "
            f"WHEN len({a}) = 0 OR len({b}) = 0 THEN 0.0 "
            f"ELSE len(list_intersect({a}, {b}))::DOUBLE / "
            f"(len({a}) + len({b}) - len(list_intersect({a}, {b}))) END)")


def _above(a: str, b: str) -> str:
    return (f"coalesce(len({a}) > 0 AND len({b}) > 0 AND "
            f"10 * len(list_intersect({a}, {b})) > 9 * (len({a}) + len({b}) - len(list_intersect({a}, {b}))), false)")


def _key(x: str) -> str:
    return f"lower(regexp_replace({x}, '[^a-zA-Z0-9]', '', 'g'))"


def _contains(h: str, n: str) -> str:
    return f"coalesce({h} ILIKE '%' || {n} || '%', false)"


_NUMERIC = "regexp_full_match(book_rating, '[0-9]+(\\.[0-9]+)?')"
_RATING = f"(CASE WHEN {_NUMERIC} THEN book_rating::DOUBLE END)"

_EXACT = f"""
l1k AS (SELECT id AS l1_id, {_key('title')} AS k, title, authors FROM l1_books),
l2k AS (SELECT id AS l2_id, {_key('book_title')} AS k, book_title, book_author, isbn FROM l2_books),
exact AS (SELECT l1_id, l2_id, 1.0::DOUBLE AS sim FROM l1k JOIN l2k USING (k)
          WHERE {_contains('authors', 'book_author')})"""

_FUZZY = _EXACT + f""",
o1 AS (SELECT * FROM l1k WHERE l1_id NOT IN (SELECT l1_id FROM exact)),
o2 AS (SELECT * FROM l2k WHERE l2_id NOT IN (SELECT l2_id FROM exact)),
t1 AS (SELECT DISTINCT k, {_trg('k')} AS g FROM o1 WHERE k IS NOT NULL),
t2 AS (SELECT DISTINCT k, {_trg('k')} AS g FROM o2 WHERE k IS NOT NULL),
kp AS (SELECT t1.k AS k1, t2.k AS k2, {_sim('t1.g', 't2.g')} AS sim FROM t1, t2
       WHERE 10 * least(len(t1.g), len(t2.g)) > 9 * greatest(len(t1.g), len(t2.g))
         AND {_above('t1.g', 't2.g')}),
fuzzy_raw AS (SELECT o1.l1_id, o2.l2_id, kp.sim, o1.authors, o2.book_author
              FROM kp JOIN o1 ON o1.k = kp.k1 JOIN o2 ON o2.k = kp.k2),
fuzzy AS (SELECT *, CASE WHEN contains({_key('authors')}, {_key('book_author')})
                          OR {_above(_trg(_key('authors')), _trg(_key('book_author')))} THEN true END AS authors_match,
                 {_key('authors')} AS l1_author_clean, {_key('book_author')} AS l2_author_clean
          FROM fuzzy_raw)"""

_LEDGER = _FUZZY + """,
pairs AS (SELECT 'exact' AS stage, l1_id, l2_id, sim, true AS authors_match FROM exact
          UNION ALL SELECT 'fuzzy', l1_id, l2_id, sim, authors_match FROM fuzzy),
ledger AS (SELECT * FROM pairs
           UNION ALL SELECT 'l1_only', id, NULL, NULL, NULL FROM l1_books
                     WHERE id NOT IN (SELECT l1_id FROM pairs)
           UNION ALL SELECT 'l2_only', NULL, id, NULL, NULL FROM l2_books
                     WHERE id NOT IN (SELECT l2_id FROM pairs))"""

_AVERAGES = f"""
averages AS (SELECT isbn, avg({_RATING}) AS avg_rating FROM l2_ratings GROUP BY isbn)"""

_CATALOG = _LEDGER + "," + _AVERAGES + """,
lx AS (SELECT ledger.*, b.isbn AS l2_isbn FROM ledger LEFT JOIN l2_books b ON b.id = ledger.l2_id),
catalog AS (
  SELECT 'matched' AS origin, b.isbn, b.book_title AS title, a.authors, a.description, a.publisher,
         a.publisheddate, a.categories
    FROM ledger x JOIN l1_books a ON a.id = x.l1_id JOIN l2_books b ON b.id = x.l2_id
   WHERE x.authors_match
  UNION ALL
  SELECT 'l1_only', NULL, a.title, a.authors, a.description, a.publisher, a.publisheddate, a.categories
    FROM ledger x JOIN l1_books a ON a.id = x.l1_id WHERE x.stage = 'l1_only'
  UNION ALL
  SELECT 'l2_only', b.isbn, b.book_title, b.book_author, NULL, NULL, NULL, NULL
    FROM ledger x JOIN l2_books b ON b.id = x.l2_id WHERE x.stage = 'l2_only'
  UNION ALL
  SELECT 'rating_only', isbn, NULL, NULL, NULL, NULL, NULL, NULL FROM averages
   WHERE isbn NOT IN (SELECT l2_isbn FROM lx WHERE l2_isbn IS NOT NULL)),
catalog_rated AS (SELECT c.*, v.avg_rating FROM catalog c LEFT JOIN averages v ON v.isbn = c.isbn)"""

EXACT_PAIRS = f"WITH {_EXACT} SELECT l1_id, l2_id, sim FROM exact"

FUZZY_PAIRS = f"WITH {_FUZZY} SELECT l1_id, l2_id, sim FROM fuzzy"

CONFIRMED_FUZZY_PAIRS = (f"WITH {_FUZZY} SELECT l1_id, l2_id, l1_author_clean, l2_author_clean, "
                         f"authors_match FROM fuzzy")

MATCH_LEDGER = f"WITH {_LEDGER} SELECT stage, l1_id, l2_id, sim, authors_match FROM ledger"

UNIFIED_CATALOG = (f"WITH {_CATALOG} SELECT origin, isbn, title, authors, description, publisher, "
                   f"publisheddate, categories, avg_rating FROM catalog_rated")

TOP_RATED_CATALOG_ROWS = f"""WITH {_CATALOG}
SELECT isbn, origin, title, authors, avg_rating FROM catalog_rated WHERE avg_rating IS NOT NULL
ORDER BY avg_rating DESC, isbn ASC NULLS FIRST, origin ASC NULLS FIRST, title ASC NULLS FIRST,
         authors ASC NULLS FIRST LIMIT 100"""

CATALOG_COMPLETENESS = f"""WITH {_CATALOG}
SELECT count(*) AS rows,
       count(*) FILTER (WHERE coalesce(origin, '') <> '' AND coalesce(isbn, '') <> ''
                          AND coalesce(title, '') <> '' AND coalesce(authors, '') <> ''
                          AND coalesce(description, '') <> '' AND coalesce(publisher, '') <> ''
                          AND coalesce(publisheddate, '') <> '' AND coalesce(categories, '') <> ''
                          AND avg_rating IS NOT NULL) AS complete_rows,
       CASE WHEN count(*) > 0 THEN 100.0 * complete_rows / count(*) END AS complete_pct
FROM catalog_rated"""

UNMATCHED_L2_ROWS = f"""WITH {_LEDGER}
SELECT id AS l2_id, isbn, book_title, book_author FROM l2_books
WHERE id NOT IN (SELECT l2_id FROM pairs)"""

UNMATCHED_L1_ROWS = f"""WITH {_LEDGER}
SELECT id AS l1_id, NULL::BOOLEAN AS l1_correct, title, description, authors, publisher,
       publisheddate, categories FROM l1_books WHERE id NOT IN (SELECT l1_id FROM pairs)"""

MATCH_FUNNEL_COUNTS = f"""WITH {_LEDGER}
SELECT count(*) AS ledger_pairs,
       count(*) FILTER (WHERE l1_id IN (SELECT l1_id FROM exact)) AS l1_matched_pairs,
       count(*) FILTER (WHERE stage = 'fuzzy') AS undecided,
       count(*) FILTER (WHERE authors_match) AS confirmed
FROM pairs"""

AUTHOR_RULE_COUNTS = f"""WITH {_FUZZY}
SELECT count(*) FILTER (WHERE {_contains('authors', 'book_author')}) AS contained,
       count(*) FILTER (WHERE {_above(_trg('authors'), _trg('book_author'))}) AS similar,
       count(*) FILTER (WHERE {_above(_trg('authors'), _trg('book_author'))}
                          AND NOT {_contains('authors', 'book_author')}) AS similar_not_contained
FROM fuzzy"""

RATING_AVERAGES = f"WITH {_AVERAGES} SELECT isbn, avg_rating FROM averages"

ORPHAN_RATING_ISBNS = f"""WITH {_CATALOG}
SELECT isbn, avg_rating FROM averages WHERE isbn NOT IN (SELECT l2_isbn FROM lx WHERE l2_isbn IS NOT NULL)"""

LEDGER_RATINGS = f"""WITH {_CATALOG}
SELECT lx.l1_id, lx.l2_id, lx.stage, v.avg_rating FROM lx LEFT JOIN averages v ON v.isbn = lx.l2_isbn"""

RATING_COVERAGE_COUNTS = f"""WITH {_CATALOG}
SELECT count(*) AS confirmed,
       count(*) FILTER (WHERE l2_isbn IN (SELECT isbn FROM averages)) AS with_rating,
       count(*) AS after_left_join
FROM lx WHERE authors_match"""

TOP_RATED_SHARED_BOOKS = f"""WITH {_EXACT}, {_AVERAGES}
SELECT e.l1_id, e.l2_id, b.isbn, b.book_title AS title, a.authors, v.avg_rating
FROM exact e JOIN l1_books a ON a.id = e.l1_id JOIN l2_books b ON b.id = e.l2_id
JOIN averages v ON v.isbn = b.isbn WHERE v.avg_rating IS NOT NULL
ORDER BY v.avg_rating DESC, e.l2_id, e.l1_id LIMIT 100"""

BOOK_RATING_STATS = f"""
SELECT b.isbn, b.book_title, b.book_author, count(r.v) AS count_rating, avg(r.v) AS avg_rating
FROM l2_books b LEFT JOIN (SELECT isbn, {_RATING} AS v FROM l2_ratings WHERE {_NUMERIC}) r ON r.isbn = b.isbn
GROUP BY b.isbn, b.book_title, b.book_author"""

RATING_DOMAIN = f"""
SELECT DISTINCT book_rating, CASE WHEN coalesce({_NUMERIC}, false) THEN 'numeric' ELSE 'non-numeric' END AS type
FROM l2_ratings"""

NUMERIC_RATINGS = f"SELECT user_id, isbn, book_rating FROM l2_ratings WHERE {_NUMERIC}"

RATING_FOR_ONE_ISBN = f"SELECT avg({_RATING}) AS avg_rating FROM l2_ratings WHERE isbn = '9798600412330'"

RATINGS_OF_ONE_ISBN = "SELECT user_id, isbn, book_rating FROM l2_ratings WHERE isbn = '9798600412330'"

RAW_TITLE_PAIRS = "SELECT a.id AS l1_id, b.id AS l2_id FROM l1_books a JOIN l2_books b ON a.title = b.book_title"

CLEAN_KEY_PAIR_COUNT = f"""
SELECT count(*)::BIGINT AS pairs FROM l1_books a JOIN l2_books b ON {_key('a.title')} = {_key('b.book_title')}"""

TITLE_CLEAN_KEYS = f"""
SELECT 'l1' AS side, id, {_key('title')} AS title_clean, false AS matched FROM l1_books
UNION ALL SELECT 'l2', id, {_key('book_title')}, false FROM l2_books"""

MATCHED_FLAGS = f"""WITH {_EXACT}
SELECT 'l1' AS side, id, id IN (SELECT l1_id FROM exact) AS matched FROM l1_books
UNION ALL SELECT 'l2', id, id IN (SELECT l2_id FROM exact) FROM l2_books"""

INHERITED_CONFIRMATION = f"""WITH {_LEDGER}
SELECT l1_id, l2_id, stage, CASE WHEN l1_id IN (SELECT l1_id FROM exact) THEN true END AS authors_match
FROM pairs"""

DUPLICATE_TITLES = "SELECT title, count(*) AS cant FROM l1_books GROUP BY title HAVING count(*) > 1"

DATE_DIGIT_MASKS = ("SELECT DISTINCT translate(publisheddate, '0123456789', 'xxxxxxxxxx') AS mask "
                    "FROM l1_books")

VALID_PARTIAL_DATES = """
SELECT id, CASE WHEN regexp_full_match(publisheddate, '[0-9]{4}(-[0-9]{2}){0,2}') THEN publisheddate
                ELSE '' END AS publisheddate_valid FROM l1_books"""

COMPLETE_L1_ROWS = """
SELECT * FROM l1_books WHERE id IS NOT NULL AND correct IS NOT NULL AND title IS NOT NULL
  AND description IS NOT NULL AND authors IS NOT NULL AND publisher IS NOT NULL
  AND publisheddate IS NOT NULL AND categories IS NOT NULL"""

L1_ROWS_101_TO_150 = "SELECT * FROM l1_books ORDER BY id LIMIT 50 OFFSET 100"

L1_ROWS_WITH_TITLE = "SELECT * FROM l1_books WHERE title = 'The Quiet Lantern Almanac'"

L1_TABLE_PROFILE = """
SELECT (SELECT count(*) FROM l1_books) AS rows,
       (SELECT count(*) FROM l1_books) - (SELECT count(*) FROM (SELECT DISTINCT correct, title, description,
            authors, publisher, publisheddate, categories FROM l1_books)) AS duplicate_rows,
       (SELECT sum((correct IS NULL)::INT + (title IS NULL)::INT + (description IS NULL)::INT
            + (authors IS NULL)::INT + (publisher IS NULL)::INT + (publisheddate IS NULL)::INT
            + (categories IS NULL)::INT) FROM l1_books)::BIGINT AS missing_cells"""

ISBN_VARIANTS = """
WITH rated AS (SELECT isbn AS rating_isbn, count(*) AS n_ratings FROM l2_ratings GROUP BY isbn),
listed AS (SELECT DISTINCT isbn AS listed_isbn FROM l2_books WHERE isbn IS NOT NULL)
SELECT r.rating_isbn, l.listed_isbn, r.n_ratings FROM rated r JOIN listed l
  ON upper(regexp_replace(r.rating_isbn, '[^0-9Xx]', '', 'g')) = upper(regexp_replace(l.listed_isbn, '[^0-9Xx]', '', 'g'))
 AND upper(regexp_replace(l.listed_isbn, '[^0-9Xx]', '', 'g')) <> ''
WHERE r.rating_isbn NOT IN (SELECT listed_isbn FROM listed)"""

BY_QUERY = {
    "isbn_variants": ISBN_VARIANTS,
    "exact_match": EXACT_PAIRS,
    "fuzzy_match": FUZZY_PAIRS,
    "confirm_authors": CONFIRMED_FUZZY_PAIRS,
    "build_match_ledger": MATCH_LEDGER,
    "integrate_catalogs": UNIFIED_CATALOG,
    "top_rated": TOP_RATED_CATALOG_ROWS,
    "completeness": CATALOG_COMPLETENESS,
    "unmatched_l1": UNMATCHED_L1_ROWS,
    "unmatched_l2": UNMATCHED_L2_ROWS,
    "match_funnel": MATCH_FUNNEL_COUNTS,
    "author_rule_overlap": AUTHOR_RULE_COUNTS,
    "rating_averages": RATING_AVERAGES,
    "save_stage": RATING_AVERAGES,
    "orphan_ratings": ORPHAN_RATING_ISBNS,
    "attach_ratings": LEDGER_RATINGS,
    "rating_coverage": RATING_COVERAGE_COUNTS,
    "top_rated_shared_books": TOP_RATED_SHARED_BOOKS,
    "book_rating_stats": BOOK_RATING_STATS,
    "rating_domain": RATING_DOMAIN,
    "numeric_ratings": NUMERIC_RATINGS,
    "rating_for_isbn": RATING_FOR_ONE_ISBN,
    "lookup_isbn": RATINGS_OF_ONE_ISBN,
    "join_raw_title": RAW_TITLE_PAIRS,
    "count_key_matches": CLEAN_KEY_PAIR_COUNT,
    "prepare_side": TITLE_CLEAN_KEYS,
    "mark_matched": MATCHED_FLAGS,
    "inherit_confirmation": INHERITED_CONFIRMATION,
    "duplicate_titles": DUPLICATE_TITLES,
    "distinct_formats": DATE_DIGIT_MASKS,
    "valid_dates": VALID_PARTIAL_DATES,
    "drop_incomplete": COMPLETE_L1_ROWS,
    "row_slice": L1_ROWS_101_TO_150,
    "lookup_title": L1_ROWS_WITH_TITLE,
    "profile_table": L1_TABLE_PROFILE,
}


# Python's str.strip() white space, as a DuckDB string and as an RE2 class.
_WS_CHARS = "(" + " || ".join(f"chr({c})" for c in (
    9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288)) + ")"
_WS_RE = ("[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
          "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]")


def _strip(x: str) -> str:
    return f"trim({x}, {_WS_CHARS})"


def _lower_trim(x: str) -> str:
    return _strip(f"lower({x})")


def _no_punct(x: str) -> str:
    return f"regexp_replace({_lower_trim(x)}, '[!-/:-@\\[-`{{-~]', '', 'g')"


_OPEN = _EXACT + """,
o1 AS (SELECT * FROM l1_books WHERE id NOT IN (SELECT l1_id FROM exact)),
o2 AS (SELECT * FROM l2_books WHERE id NOT IN (SELECT l2_id FROM exact))"""

_BEST_FUZZY = _OPEN + f""",
cand AS (SELECT o2.id AS l2_id, o1.id AS l1_id, {_sim(_trg('o1.title'), _trg('o2.book_title'))} AS sim
         FROM o1, o2
         WHERE {_above(_trg('o1.title'), _trg('o2.book_title'))} AND {_contains('o1.authors', 'o2.book_author')}),
best AS (SELECT l2_id, arg_min(l1_id, (-sim, l1_id)) AS l1_id, max(sim) AS sim FROM cand GROUP BY l2_id)"""

BEST_FUZZY_PICKS = f"WITH {_BEST_FUZZY} SELECT l2_id, l1_id, sim FROM best"

_BATCH = _BEST_FUZZY + """,
batch AS (SELECT id, isbn, book_title FROM o2 ORDER BY book_title ASC NULLS LAST, id LIMIT 1000),
batch_cand AS (SELECT cand.* FROM cand JOIN batch ON batch.id = cand.l2_id),
batch_best AS (SELECT l2_id, arg_min(l1_id, (-sim, l1_id)) AS l1_id, max(sim) AS sim FROM batch_cand GROUP BY l2_id)"""

NEXT_BATCH_ROWS = f"WITH {_BATCH} SELECT id, book_title FROM batch"

FIRST_BATCH_MATCHES = f"WITH {_BATCH} SELECT l2_id, l1_id, sim FROM batch_best"

FIRST_BATCH_UNMATCHED = f"""WITH {_BATCH},
matched_titles AS (SELECT DISTINCT b.book_title FROM batch b JOIN batch_best m ON m.l2_id = b.id
                   WHERE b.book_title IS NOT NULL)
SELECT id AS l2_id, isbn, book_title, NULL::DOUBLE AS sim FROM batch
WHERE book_title IS NULL OR book_title NOT IN (SELECT book_title FROM matched_titles)"""

BEST_EXACT_PICKS = f"""WITH {_EXACT},
picks AS (SELECT l2_id, min(l1_id) AS l1_id FROM exact GROUP BY l2_id)
SELECT p.l2_id, p.l1_id, {_sim(_trg('a.title'), _trg('b.book_title'))} AS sim
FROM picks p JOIN l1_books a ON a.id = p.l1_id JOIN l2_books b ON b.id = p.l2_id
ORDER BY sim DESC, p.l2_id LIMIT 50"""

TITLE_KEY_FORMS = f"""
SELECT 'l1' AS side, id, {_key('title')} AS alnum_key, {_lower_trim('title')} AS lower_trim_key,
       {_no_punct('title')} AS no_punct_key FROM l1_books
UNION ALL
SELECT 'l2', id, {_key('book_title')}, {_lower_trim('book_title')}, {_no_punct('book_title')} FROM l2_books"""

LOWER_TITLE_PAIRS = f"""
SELECT a.id AS l1_id, b.id AS l2_id FROM l1_books a JOIN l2_books b ON {_lower_trim('a.title')} = {_lower_trim('b.book_title')}"""

NO_PUNCT_TITLE_PAIRS = f"""
SELECT a.id AS l1_id, b.id AS l2_id FROM l1_books a JOIN l2_books b ON {_no_punct('a.title')} = {_no_punct('b.book_title')}"""

LONGEST_LEDGER_ISBN = f"""WITH {_CATALOG}
SELECT l1_id, l2_id, l2_isbn, length(l2_isbn)::INT AS isbn_length FROM lx
ORDER BY length(l2_isbn) DESC NULLS LAST, l2_id ASC NULLS LAST, l1_id ASC NULLS LAST LIMIT 1"""

AUTHOR_DISAGREEMENTS = f"""WITH {_FUZZY}
SELECT l1_id, l2_id, authors, book_author, {_sim(_trg('authors'), _trg('book_author'))} AS sim FROM fuzzy
WHERE {_above(_trg('authors'), _trg('book_author'))} AND NOT {_contains('authors', 'book_author')}
ORDER BY l1_id, l2_id LIMIT 100"""

TITLE_AUTHOR_FORMS = f"""
WITH a AS (SELECT id, {_key('title')} AS k, title, authors FROM l1_books),
     b AS (SELECT id, {_key('book_title')} AS k, book_title, book_author FROM l2_books),
     ka AS (SELECT DISTINCT k, {_trg('k')} AS g FROM a WHERE k IS NOT NULL),
     kb AS (SELECT DISTINCT k, {_trg('k')} AS g FROM b WHERE k IS NOT NULL),
     kp AS (SELECT ka.k AS k1, kb.k AS k2 FROM ka, kb
            WHERE 10 * least(len(ka.g), len(kb.g)) > 9 * greatest(len(ka.g), len(kb.g)) AND {_above('ka.g', 'kb.g')})
SELECT a.id AS l1_id, b.id AS l2_id,
       CASE WHEN coalesce(contains({_key('a.authors')}, {_key('b.book_author')}), false)
              OR {_above(_trg(_key('a.authors')), _trg(_key('b.book_author')))} THEN 'agree' ELSE 'disagree' END AS form,
       {_sim(_trg('a.title'), _trg('b.book_title'))} AS title_sim,
       {_sim(_trg('a.authors'), _trg('b.book_author'))} AS author_sim
FROM kp JOIN a ON a.k = kp.k1 JOIN b ON b.k = kp.k2"""

WEAKEST_SAMPLE_MATCHES = f"""
WITH a AS (SELECT id, title, {_key('title')} AS k FROM l1_books ORDER BY k ASC NULLS LAST, id LIMIT 1000),
     b AS (SELECT id, {_key('book_title')} AS k FROM l2_books ORDER BY k ASC NULLS LAST, id LIMIT 1000)
SELECT a.id AS l1_id, b.id AS l2_id, a.k AS l1_key, b.k AS l2_key, {_sim(_trg('a.k'), _trg('b.k'))} AS sim
FROM a, b WHERE {_above(_trg('a.title'), _trg('b.k'))}
ORDER BY sim, l1_id, l2_id LIMIT 100"""

KEY_VIOLATIONS = f"""WITH {_LEDGER}
SELECT 'l1_duplicate' AS "check", id, count(*) AS n FROM l1_books GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'l2_duplicate', id, count(*) FROM l2_books GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'l1_missing', l1_id, count(*) FROM ledger WHERE l1_id IS NOT NULL
          AND l1_id NOT IN (SELECT id FROM l1_books) GROUP BY l1_id
UNION ALL SELECT 'l2_missing', l2_id, count(*) FROM ledger WHERE l2_id IS NOT NULL
          AND l2_id NOT IN (SELECT id FROM l2_books) GROUP BY l2_id"""

_TEXT_COLS = ["title", "description", "authors", "publisher", "publisheddate", "categories"]

TOP_VALUES_PER_COLUMN = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM l1_books WHERE {c} IS NOT NULL" for c in _TEXT_COLS) + """),
c AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY column_name, value),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rank FROM c)
SELECT column_name, rank::INT AS rank, value, n FROM r WHERE rank <= 10"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS missing, count(DISTINCT {c}) AS distinct_values, "
    + ("NULL::BIGINT, NULL::BIGINT" if c == "correct" else f"min(length({c}))::BIGINT, max(length({c}))::BIGINT")
    + " FROM l1_books" for c in ["correct", *_TEXT_COLS])

FRAME_SHAPE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null, count(*) AS rows FROM l1_books"
    for c, t in [("id", "bigint"), ("correct", "boolean")] + [(c, "string") for c in _TEXT_COLS])

DATE_SHAPE_COUNTS = """
SELECT regexp_replace(regexp_replace(publisheddate, '[A-Za-z]', 'a', 'g'), '\\p{Nd}', 'n', 'g') AS mask, count(*) AS n
FROM l1_books GROUP BY 1"""

SWAPPED_DATES_FIXED = f"""
SELECT id,
  CASE WHEN regexp_full_match({_strip('categories')}, '[0-9]{{4}}(-[0-9]{{2}}){{0,2}}')
        AND (publisheddate IS NULL OR regexp_full_match(publisheddate, '{_WS_RE}*'))
       THEN categories ELSE publisheddate END AS publisheddate,
  CASE WHEN regexp_full_match({_strip('categories')}, '[0-9]{{4}}(-[0-9]{{2}}){{0,2}}')
        AND (publisheddate IS NULL OR regexp_full_match(publisheddate, '{_WS_RE}*'))
       THEN publisheddate ELSE categories END AS categories
FROM l1_books"""

_GRAMMAR = ('(?s)(?:"[^"]*(?:""[^"]*)*"|[^,]+),{ws}*(?:"[^"]*(?:""[^"]*)*"|[^,]*),{ws}*'
            '(?:"\\[.*?\\]"|\\[.*?\\]|),{ws}*[^,]*,{ws}*(?:\\p{{Nd}}{{4}}(?:-\\p{{Nd}}{{2}}){{0,2}}|),{ws}*'
            '(?:"\\[.*?\\]"|\\[.*?\\]|){ws}*').format(ws=_WS_RE)

FLAGGED_LINES = (f"SELECT file, line_no, regexp_full_match({_strip('line')}, '{_GRAMMAR}') AS correct, "
                 f"{_strip('line')} AS line FROM l1_lines")

QUARANTINED_LINES = (f"SELECT file, line_no, {_strip('line')} AS line, "
                     f"regexp_matches({_strip('line')}, '\\p{{Nd}}\\p{{Nd}}$') AS rejected FROM l1_lines")

PADDED_LINES = (f"SELECT file, line_no, CASE WHEN regexp_matches({_strip('line')}, '/\\p{{Nd}}{{2}}$') "
                f"THEN {_strip('line')} || ',' ELSE {_strip('line')} END AS line FROM l1_lines")

BODY_LINES = (f"SELECT file, line_no, {_strip('line')} AS line FROM l1_lines "
              f"WHERE line_no <> 1 AND {_strip('line')} <> ''")

STRIPPED_LINES = f"SELECT file, line_no, {_strip('line')} AS line FROM l1_lines"

L2_HALVES = """
SELECT id, CASE WHEN row_number() OVER (ORDER BY id) <= (count(*) OVER ()) // 2 THEN 1 ELSE 2 END AS half
FROM l2_books"""

L2_BOOKS = "SELECT id, isbn, book_title, book_author FROM l2_books"

L2_BOOKS_AFTER_CSV = ("SELECT id, nullif(isbn, ''), nullif(book_title, ''), nullif(book_author, '') "
                      "FROM l2_books")

STREAMED_RATING_AVERAGES = f"SELECT isbn, count({_RATING}) AS n_ratings, avg({_RATING}) AS avg_rating FROM l2_ratings GROUP BY isbn"

BY_QUERY.update({
    "best_fuzzy_match": BEST_FUZZY_PICKS,
    "next_batch": NEXT_BATCH_ROWS,
    "match_batch": FIRST_BATCH_MATCHES,
    "unmatched_in_batch": FIRST_BATCH_UNMATCHED,
    "best_exact_match": BEST_EXACT_PICKS,
    "title_keys": TITLE_KEY_FORMS,
    "join_lower_title": LOWER_TITLE_PAIRS,
    "join_no_punct_title": NO_PUNCT_TITLE_PAIRS,
    "longest_isbn": LONGEST_LEDGER_ISBN,
    "author_disagreements": AUTHOR_DISAGREEMENTS,
    "fuzzy_title_author_match": TITLE_AUTHOR_FORMS,
    "sample_fuzzy_match": WEAKEST_SAMPLE_MATCHES,
    "check_keys": KEY_VIOLATIONS,
    "profile_values": TOP_VALUES_PER_COLUMN,
    "profile_columns": COLUMN_PROFILE,
    "frame_info": FRAME_SHAPE,
    "format_counts": DATE_SHAPE_COUNTS,
    "fix_swapped": SWAPPED_DATES_FIXED,
    "flag_lines": FLAGGED_LINES,
    "stream_flag_lines": FLAGGED_LINES,
    "quarantine_lines": QUARANTINED_LINES,
    "pad_trailing_date": PADDED_LINES,
    "read_lines": BODY_LINES,
    "write_lines": STRIPPED_LINES,
    "split_halves": L2_HALVES,
    "concat_parts": L2_BOOKS,
    "write_csv_roundtrip": L2_BOOKS_AFTER_CSV,
    "stream_rating_averages": STREAMED_RATING_AVERAGES,
})

REVERSE_AUTHOR_CONFIRMATION = f"""WITH {_FUZZY}
SELECT l1_id, l2_id,
       CASE WHEN coalesce(lower(trim(book_author)) LIKE '%' || lower(trim(authors)) || '%', false) THEN true END
         AS authors_match
FROM fuzzy"""

_CATALOG_COLS = ["origin", "isbn", "title", "authors", "description", "publisher", "publisheddate", "categories"]

CATALOG_COLUMN_PROFILE = f"WITH {_CATALOG}, back AS (SELECT " + ", ".join(
    f"nullif({c}, '') AS {c}" for c in _CATALOG_COLS) + ", avg_rating FROM catalog_rated) " + " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS missing, "
     f"count(DISTINCT {c}) AS distinct_values, min(length({c}))::BIGINT AS min_length, "
     f"max(length({c}))::BIGINT AS max_length, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, "
     f"NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev FROM back" for c in _CATALOG_COLS]
    + ["SELECT 'avg_rating', count(*), count(*) - count(avg_rating), count(DISTINCT avg_rating), NULL, NULL, "
       "min(avg_rating), max(avg_rating), avg(avg_rating), stddev_samp(avg_rating) FROM back"])

BY_QUERY.update({
    "confirm_authors_reverse": REVERSE_AUTHOR_CONFIRMATION,
    "profile_catalog": CATALOG_COLUMN_PROFILE,
})

CATALOG_WITH_REJECTED = f"""WITH {_CATALOG},
rej1 AS (SELECT l1_id FROM ledger WHERE l1_id IS NOT NULL GROUP BY l1_id
         HAVING bool_and(stage = 'fuzzy' AND authors_match IS NULL)),
rej2 AS (SELECT l2_id FROM ledger WHERE l2_id IS NOT NULL GROUP BY l2_id
         HAVING bool_and(stage = 'fuzzy' AND authors_match IS NULL))
SELECT origin, isbn, title, authors, description, publisher, publisheddate, categories, avg_rating FROM catalog_rated
UNION ALL
SELECT 'l1_only', NULL, a.title, a.authors, a.description, a.publisher, a.publisheddate, a.categories, NULL
  FROM rej1 JOIN l1_books a ON a.id = rej1.l1_id
UNION ALL
SELECT 'l2_only', b.isbn, b.book_title, b.book_author, NULL, NULL, NULL, NULL, v.avg_rating
  FROM rej2 JOIN l2_books b ON b.id = rej2.l2_id LEFT JOIN averages v ON v.isbn = b.isbn"""

BY_QUERY["catalog_with_rejected"] = CATALOG_WITH_REJECTED

LISTINGS_IN_CATALOG_COLUMNS = """
SELECT 'l1' AS source, id, NULL AS isbn, title, description, authors, publisher, publisheddate, categories,
       NULL::DOUBLE AS avg_rating FROM l1_books
UNION ALL
SELECT 'l2', id, isbn, book_title, NULL, book_author, NULL, NULL, NULL, NULL FROM l2_books"""

RATING_STATISTICS = f"""WITH {_CATALOG},
v AS (SELECT 'book_rating' AS column_name, {_RATING} AS x FROM l2_ratings
      UNION ALL SELECT 'avg_rating', avg_rating FROM catalog_rated)
SELECT column_name, 'values' AS statistic, count(x)::DOUBLE AS value FROM v GROUP BY ALL
UNION ALL SELECT column_name, 'zeros', count(*) FILTER (WHERE x = 0) FROM v GROUP BY ALL
""" + "".join(f"UNION ALL SELECT column_name, 'p{q}', quantile_cont(x, {q / 100}) FROM v GROUP BY ALL\n" for q in (5, 25, 50, 75, 95)) + """
UNION ALL SELECT column_name, 'bin ' || floor(x)::BIGINT, count(*) FROM v WHERE x IS NOT NULL GROUP BY ALL"""

_L1_TEXTS = ["description", "publisher", "publisheddate", "categories"]

MERGED_WORKS = f"""WITH RECURSIVE {_LEDGER}, {_AVERAGES},
links AS (SELECT 2 * l1_id AS a, 2 * l2_id + 1 AS b FROM ledger WHERE authors_match),
either AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(n, m) AS (SELECT 2 * id, 2 * id FROM l1_books UNION SELECT 2 * id + 1, 2 * id + 1 FROM l2_books
                UNION SELECT r.n, e.b FROM reach r JOIN either e ON e.a = r.m),
works AS (SELECT n, min(m) AS w FROM reach GROUP BY n),
one AS (SELECT w, min(id) AS l1_id, count(*) AS n_l1,
               {", ".join(f"arg_min({c}, id) FILTER (WHERE {c} <> '') AS {c}" for c in ["title", "authors", *_L1_TEXTS])}
        FROM works JOIN l1_books ON n = 2 * id GROUP BY w),
two AS (SELECT w, min(id) AS l2_id, count(*) AS n_l2, count(DISTINCT isbn) AS n_isbns,
               {", ".join(f"arg_min({c}, id) FILTER (WHERE {c} <> '') AS {c}" for c in ["isbn", "book_title", "book_author"])}
        FROM works JOIN l2_books ON n = 2 * id + 1 GROUP BY w),
rated AS (SELECT w, avg({_RATING}) AS avg_rating
          FROM (SELECT DISTINCT w, isbn FROM works JOIN l2_books ON n = 2 * id + 1) JOIN l2_ratings USING (isbn) GROUP BY w)
SELECT l1_id, l2_id, coalesce(n_l1, 0), coalesce(n_l2, 0), coalesce(n_isbns, 0), isbn, coalesce(book_title, title), description,
       coalesce(authors, book_author), publisher, publisheddate, categories, avg_rating
FROM one FULL JOIN two USING (w) LEFT JOIN rated USING (w)"""

_BEFORE = _CATALOG.replace("l2_books", "first_half")
CATALOG_CHANGES = f"""WITH
earlier AS (WITH first_half AS (SELECT * FROM l2_books ORDER BY id LIMIT (SELECT count(*) // 2 FROM l2_books)), {_BEFORE}
            SELECT {", ".join(_CATALOG_COLS)}, 1 AS b, 0 AS a FROM catalog_rated),
later AS (WITH {_CATALOG} SELECT {", ".join(_CATALOG_COLS)}, 0 AS b, 1 AS a FROM catalog_rated)
SELECT {", ".join(_CATALOG_COLS)}, sum(b)::BIGINT, sum(a)::BIGINT
FROM (FROM earlier UNION ALL FROM later) GROUP BY ALL HAVING sum(a) <> sum(b)"""

BY_QUERY.update({
    "project_to": LISTINGS_IN_CATALOG_COLUMNS,
    "profile_ratings": RATING_STATISTICS,
    "merge_works": MERGED_WORKS,
    "catalog_changes": CATALOG_CHANGES,
})


def _weigh(x: str, weights: list[int]) -> str:
    return "(" + " + ".join(f"(instr('0123456789X', substr({x}, {i}, 1)) - 1) * {w}" for i, w in enumerate(weights, 1)) + ")"


def _editions(table: str) -> str:
    return f"""(SELECT *, CASE
    WHEN regexp_full_match(t, '97[89][0-9]{{10}}') AND {_weigh("t", [1, 3] * 6 + [1])} % 10 = 0 THEN t
    WHEN regexp_full_match(u, '[0-9]{{9}}[0-9X]') AND {_weigh("u", list(range(10, 0, -1)))} % 11 = 0
    THEN '978' || u[:9] || (10 - (38 + {_weigh("u", [3, 1] * 4 + [3])}) % 10) % 10 END AS isbn13
  FROM (SELECT *, CASE WHEN length(t) = 9 THEN '0' || t ELSE t END AS u
        FROM (SELECT *, replace(regexp_replace(isbn, '[-\\s]', '', 'g'), 'x', 'X') AS t FROM {table})))"""


EDITION_RATINGS = f"""WITH
listed AS (SELECT isbn13, arg_min(book_title, id) FILTER (WHERE book_title IS NOT NULL) AS title, count(*) AS n
           FROM {_editions("l2_books")} WHERE isbn13 IS NOT NULL GROUP BY isbn13),
rated AS (SELECT isbn13, count({_RATING}) AS n_ratings, avg({_RATING}) AS avg_rating
          FROM {_editions("l2_ratings")} WHERE isbn13 IS NOT NULL GROUP BY isbn13)
SELECT isbn13, title, coalesce(n, 0), coalesce(n_ratings, 0), avg_rating FROM listed FULL JOIN rated USING (isbn13)"""

SIMILAR_BOOKS = """WITH reads AS (SELECT DISTINCT isbn, user_id FROM l2_ratings),
sizes AS (SELECT isbn, count(*) AS n FROM reads GROUP BY isbn),
pairs AS (SELECT a.isbn, b.isbn AS other, count(*) AS shared FROM reads a JOIN reads b USING (user_id)
          WHERE a.isbn <> b.isbn GROUP BY ALL HAVING count(*) >= 2),
scored AS (SELECT pairs.*, shared / (x.n + y.n - shared) AS similarity
           FROM pairs JOIN sizes x USING (isbn) JOIN sizes y ON y.isbn = other)
SELECT isbn, row_number() OVER (PARTITION BY isbn ORDER BY similarity DESC, other) AS rank, other, shared, similarity
FROM scored QUALIFY rank <= 10"""

_ITEM = r"""('([^'\\]|\\.)*'|"([^"\\]|\\.)*")""".replace("'", "''")
CATALOG_TRENDS = f"""WITH {_CATALOG},
books AS (SELECT avg_rating, CASE WHEN regexp_full_match(publisheddate, '[0-9]{{4}}(-[0-9]{{2}}){{0,2}}')
                                  THEN publisheddate[:4]::INT // 10 * 10 END AS decade,
                 CASE WHEN regexp_full_match(categories, '\\s*\\[\\s*{_ITEM}(\\s*,\\s*{_ITEM})*\\s*\\]\\s*', 's')
                      THEN list_distinct(list_transform(regexp_extract_all(categories, '{_ITEM}', 0, 's'),
                                                        lambda x: regexp_replace(x[2:-2], '\\\\(.)', '\\1', 'gs')))
                      ELSE [NULL] END AS items FROM catalog_rated),
each AS (SELECT unnest(items) AS category, decade, avg_rating FROM books)
SELECT 'category_decade', category, decade, count(*), count(avg_rating), avg(avg_rating) FROM each GROUP BY category, decade
UNION ALL SELECT 'category', category, NULL, count(*), count(avg_rating), avg(avg_rating) FROM each GROUP BY category
UNION ALL SELECT 'decade', NULL, decade, count(*), count(avg_rating), avg(avg_rating) FROM books GROUP BY decade
UNION ALL SELECT 'total', NULL, NULL, count(*), count(avg_rating), avg(avg_rating) FROM books"""

BY_QUERY.update({
    "ratings_by_edition": EDITION_RATINGS,
    "similar_books": SIMILAR_BOOKS,
    "catalog_trends": CATALOG_TRENDS,
})
