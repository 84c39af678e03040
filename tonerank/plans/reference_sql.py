"""Reference SQL (DuckDB) for the article, scoring and request jobs.

Each constant is a complete query over the input tables registered as views
under their names. Tests compare the jobs with them. The SQL states the same
rules as the Spark code in a different way: templates are removed by a
recursive CTE until none is left, heading levels are spelled out one by one
(no back-references), and token context comes from ``lag`` over positions.
"""

from __future__ import annotations

# Unicode white space, as in tonerank.functions.text.
WS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _clean(col: str) -> str:
    """Markup cleaning after templates are gone (see ``with_clean_text``)."""
    t = f"regexp_replace({col}, '(?i)<ref(?:\\s[^>]*[^/>]|\\s)?>[\\s\\S]*?</ref\\s*>', '', 'g')"
    t = f"regexp_replace({t}, '(?i)<ref(?:\\s[^>]*)?/>', '', 'g')"
    t = f"regexp_replace({t}, '</?[a-zA-Z][^<>]*>', '', 'g')"
    t = f"regexp_replace({t}, '\\[\\[([^\\[\\]|]*)\\|([^\\[\\]]*)\\]\\]', '\\2', 'g')"
    t = f"regexp_replace({t}, '\\[\\[([^\\[\\]|]*)\\]\\]', '\\1', 'g')"
    t = (f"regexp_replace({t}, '\\[(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//[^\\s\\]]+\\s+([^\\]]*)\\]',"
         f" '\\1', 'g')")
    t = f"regexp_replace({t}, '''{{2,}}', '', 'g')"
    for n in range(6, 0, -1):
        eq = "=" * n
        t = f"regexp_replace({t}, '(?m)^[ \\t]*{eq}[ \\t]*(.*?)[ \\t]*{eq}[ \\t]*$', '\\1', 'g')"
    for entity, char in (("&nbsp;", "\u00a0"), ("&mdash;", "\u2014"), ("&lt;", "<"),
                         ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")):
        t = f"replace({t}, '{entity}', '{char}')"
    t = f"regexp_replace({t}, '\n\n\n+', '\n\n', 'g')"
    t = f"regexp_replace({t}, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')"
    return t


INNER_TEMPLATE = r"\{\{[^{}]*\}\}"

# Newest revision per page and its cleaned text, for every namespace; the
# rows keep ns so callers filter articles.
_PAGES = f"""
heads AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY rev_id DESC, fetched_at DESC,
           ns DESC, title DESC, url DESC, wikitext DESC) AS rn
    FROM wiki_pages) WHERE rn = 1),
tmpl(page_id, t, n) AS (
  SELECT page_id, regexp_replace(wikitext, '<!--[\\s\\S]*?-->', '', 'g'), 0
  FROM heads WHERE ns = 0 AND wikitext IS NOT NULL
  UNION ALL
  SELECT page_id, regexp_replace(t, '{INNER_TEMPLATE}', '', 'g'), n + 1 FROM tmpl
  WHERE regexp_matches(t, '{INNER_TEMPLATE}')),
untemplated AS (
  SELECT page_id, t FROM tmpl WHERE NOT regexp_matches(t, '{INNER_TEMPLATE}')),
articles AS (
  SELECT h.page_id, h.rev_id, h.title,
         coalesce(h.url, 'https://wiki.example.org/wiki/' || replace(h.title, ' ', '_')) AS url,
         {_clean('u.t')} AS text, h.fetched_at
  FROM heads h LEFT JOIN untemplated u USING (page_id)
  WHERE h.ns = 0)"""

_BOOST = ("CASE WHEN {k} IN ('very','extremely','really','deeply','hugely') THEN 1 "
          "WHEN {k} IN ('slightly','barely','somewhat') THEN 2 "
          "WHEN {k} IN ('not','never','no','isn''t','doesn''t','don''t','without') THEN 3 ELSE 0 END")


def _b(code: str) -> str:
    return f"(CASE WHEN {code} = 1 THEN 0.293 WHEN {code} = 2 THEN -0.293 ELSE 0.0 END)"


def _m(code: str) -> str:
    return f"(CASE WHEN {code} = 3 THEN -0.74 ELSE 1.0 END)"


def _rules(hits: str) -> str:
    """The contribution ``v`` of each row of ``hits`` after all rules."""
    return f"""
  SELECT *,
    valence + CASE WHEN upper(tok) = tok AND lower(tok) <> tok AND has_lower
                   THEN 0.733 * sign(valence) ELSE 0.0 END AS v0,
    v0 + {_b('c1')} * sign(v0) * 1.0 AS v1,
    v1 + {_b('c2')} * sign(v1) * 0.95 AS v2,
    v2 + {_b('c3')} * sign(v2) * 0.9 AS v3,
    v3 * {_m('c1')} * {_m('c2')} * {_m('c3')} AS v4,
    v4 * CASE WHEN but_pos IS NOT NULL AND pos < but_pos THEN 0.5
              WHEN but_pos IS NOT NULL AND pos > but_pos THEN 1.5 ELSE 1.0 END AS v
  FROM {hits}"""


# Lexicon hits of any (id, text) relation named ``docs``; the caller defines it.
_HITS = f"""
lex AS (SELECT term, valence FROM lexicon_terms WHERE NOT regexp_matches(term, '{WS}')),
toklists AS (
  SELECT id, text, list_filter(regexp_split_to_array(text, '{WS}+'), lambda x: x <> '') AS toks
  FROM docs WHERE text IS NOT NULL),
toks AS (
  SELECT id, text, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos FROM toklists),
keyed AS (
  SELECT id, text, tok, pos,
         regexp_replace(lower(tok), '^[^\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+$', '', 'g') AS key
  FROM toks),
ctx AS (
  SELECT *, {_BOOST.format(k='key')} AS code FROM keyed),
ctx2 AS (
  SELECT id, text, tok, pos, key,
         coalesce(lag(code, 1) OVER w, 0) AS c1, coalesce(lag(code, 2) OVER w, 0) AS c2,
         coalesce(lag(code, 3) OVER w, 0) AS c3,
         min(CASE WHEN key = 'but' THEN pos END) OVER (PARTITION BY id) AS but_pos,
         regexp_matches(text, '\\p{{Ll}}') AS has_lower
  FROM ctx WINDOW w AS (PARTITION BY id ORDER BY pos)),
hits AS (
  SELECT c.*, coalesce(k.term, l.term) AS term, coalesce(k.valence, l.valence) AS valence
  FROM ctx2 c LEFT JOIN lex k ON k.term = c.key
  LEFT JOIN lex l ON k.term IS NULL AND l.term = lower(c.tok)
  WHERE coalesce(k.term, l.term) IS NOT NULL),
rules AS ({_rules('hits')}),
sums AS (
  SELECT id, CAST(sum(CAST(v AS DECIMAL(24,12))) AS DOUBLE) AS s, count(*) AS n FROM rules GROUP BY id),
scores AS (
  SELECT d.id,
    CASE WHEN d.text IS NULL THEN NULL WHEN coalesce(x.n, 0) = 0 THEN 0.0
         ELSE round(x.s2 / sqrt(x.s2 * x.s2 + 15.0), 4) + 0.0 END AS sentiment
  FROM docs d LEFT JOIN (
    SELECT sums.*, s + sign(s) * (0.292 * least(4, length(text) - length(replace(text, '!', '')))) AS s2
    FROM sums JOIN docs USING (id)) x USING (id))"""

_SCORED = f"""WITH RECURSIVE {_PAGES},
docs AS (SELECT page_id AS id, text FROM articles),
{_HITS}"""

TO_ARTICLES_SQL = f"""WITH RECURSIVE {_PAGES}
SELECT page_id, rev_id, title, url, text, fetched_at FROM articles"""

SCORE_LEXICON_SQL = f"""{_SCORED}
SELECT id AS page_id, sentiment FROM scores"""

POLARITY_STRENGTH_SQL = f"""{_SCORED}
SELECT id AS page_id, sentiment, CAST(sign(sentiment) AS INTEGER) AS polarity,
       abs(sentiment) + 0.0 AS strength FROM scores"""

RANK_ARTICLES_SQL = f"""{_SCORED}
SELECT row_number() OVER (ORDER BY sentiment DESC NULLS LAST, id) AS rank, id AS page_id, sentiment
FROM scores"""

LEXICON_HITS_SQL = f"""{_SCORED}
SELECT d.id AS page_id, coalesce(len(t.toks), 0) AS tokens, coalesce(h.hits, 0) AS hits,
       coalesce(h.pos_hits, 0) AS positive_hits, coalesce(h.neg_hits, 0) AS negative_hits,
       coalesce(h.raw, 0.0) + 0.0 AS raw_sum
FROM docs d LEFT JOIN toklists t USING (id)
LEFT JOIN (SELECT id, count(*) AS hits, count(*) FILTER (WHERE valence > 0) AS pos_hits,
                  count(*) FILTER (WHERE valence < 0) AS neg_hits,
                  CAST(sum(CAST(valence AS DECIMAL(24,12))) AS DOUBLE) AS raw
           FROM hits GROUP BY id) h USING (id)"""

CATEGORY_SENTIMENT_SQL = f"""{_SCORED},
links AS (SELECT DISTINCT page_id, lower(trim(category)) AS category FROM category_links)
SELECT l.category, count(*) AS articles, count(s.sentiment) AS scored,
       round(avg(s.sentiment), 3) + 0.0 AS mean_sentiment
FROM links l JOIN scores s ON s.id = l.page_id GROUP BY l.category"""

# Requests: keyword matches and category members, ranked and cut.
_SELECTION = f"""
req_words AS (
  SELECT request_id, max_pages, list_distinct(regexp_extract_all(lower(request), '[\\p{{L}}\\p{{N}}]+')) AS w
  FROM search_requests WHERE NOT is_category),
art_words AS (
  SELECT page_id, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}]+')) AS word
  FROM articles WHERE text IS NOT NULL),
matches AS (
  SELECT r.request_id, r.max_pages, a.page_id, count(*) AS hits, count(DISTINCT a.word) AS matched,
         any_value(len(r.w)) AS nw
  FROM req_words r JOIN art_words a ON list_contains(r.w, a.word)
  GROUP BY r.request_id, r.max_pages, a.page_id),
search_ranked AS (
  SELECT request_id, max_pages, page_id, hits,
         row_number() OVER (PARTITION BY request_id ORDER BY hits DESC, page_id) AS rank
  FROM matches WHERE matched = nw),
edges AS (SELECT DISTINCT lower(trim(parent)) AS p, lower(trim(child)) AS c FROM category_tree),
cat_req AS (SELECT request_id, max_pages, lower(trim(request)) AS root FROM search_requests WHERE is_category),
reach(root, cat, depth) AS (
  SELECT DISTINCT root, root, 0 FROM cat_req
  UNION
  SELECT r.root, e.c, r.depth + 1 FROM reach r JOIN edges e ON r.cat = e.p
  WHERE r.depth < (SELECT count(*) FROM edges)),
members AS (
  SELECT DISTINCT q.request_id, q.max_pages, l.page_id
  FROM cat_req q JOIN (SELECT DISTINCT root, cat FROM reach) r ON r.root = q.root
  JOIN category_links l ON lower(trim(l.category)) = r.cat
  JOIN articles a ON a.page_id = l.page_id),
cat_ranked AS (
  SELECT request_id, max_pages, page_id,
         row_number() OVER (PARTITION BY request_id ORDER BY page_id) AS rank FROM members),
selection AS (
  SELECT request_id, 'search' AS mode, rank, page_id FROM search_ranked
  WHERE max_pages IS NULL OR rank <= max_pages
  UNION ALL
  SELECT request_id, 'category' AS mode, rank, page_id FROM cat_ranked
  WHERE max_pages IS NULL OR rank <= max_pages)"""

SEARCH_ARTICLES_SQL = f"""WITH RECURSIVE {_PAGES}, {_SELECTION}
SELECT s.request_id, s.rank, s.page_id, a.title, a.url, s.hits
FROM search_ranked s JOIN articles a USING (page_id)
WHERE s.max_pages IS NULL OR s.rank <= s.max_pages"""

CATEGORY_ARTICLES_SQL = f"""WITH RECURSIVE {_PAGES}, {_SELECTION}
SELECT c.request_id, c.rank, c.page_id, a.title, a.url
FROM cat_ranked c JOIN articles a USING (page_id)
WHERE c.max_pages IS NULL OR c.rank <= c.max_pages"""

MULTI_REQUEST_ARTICLES_SQL = f"""WITH RECURSIVE {_PAGES}, {_SELECTION}
SELECT request_id, mode, rank, page_id FROM selection"""

REQUEST_SIZE_SQL = f"""WITH RECURSIVE {_PAGES}, {_SELECTION},
counts AS (
  SELECT request_id, count(*) AS n FROM search_ranked GROUP BY request_id
  UNION ALL SELECT request_id, count(*) FROM cat_ranked GROUP BY request_id)
SELECT q.request_id,
       CASE WHEN q.max_pages IS NULL THEN coalesce(c.n, 0)
            ELSE least(coalesce(c.n, 0), q.max_pages) END AS size
FROM search_requests q LEFT JOIN counts c USING (request_id)"""

_RANKING = f"""WITH RECURSIVE {_PAGES}, {_SELECTION},
docs AS (SELECT page_id AS id, text FROM articles),
{_HITS},
ranking AS (
  SELECT s.request_id,
         row_number() OVER (PARTITION BY s.request_id ORDER BY sc.sentiment DESC NULLS LAST, s.page_id) AS rank,
         s.page_id, a.title, a.url, sc.sentiment
  FROM selection s JOIN articles a USING (page_id) JOIN scores sc ON sc.id = s.page_id)"""

RANK_REQUEST_BATCH_SQL = f"""{_RANKING}
SELECT request_id, rank, page_id, title, url, sentiment FROM ranking"""

MEAN_SENTIMENT_SQL = f"""{_RANKING}
SELECT q.request_id, round(avg(r.sentiment), 3) + 0.0 AS mean_sentiment
FROM search_requests q LEFT JOIN ranking r USING (request_id) GROUP BY q.request_id"""

NEUTRAL_ARTICLES_SQL = f"""{_RANKING}
SELECT request_id, rank, page_id, title, sentiment FROM ranking
WHERE sentiment IS NOT NULL AND abs(sentiment) < 0.25"""

NEUTRAL_SHARE_SQL = f"""{_RANKING}
SELECT q.request_id,
       count(*) FILTER (WHERE r.sentiment IS NOT NULL AND abs(r.sentiment) < 0.25) AS neutral,
       count(r.sentiment) AS scored,
       CASE WHEN count(r.sentiment) > 0 THEN
         count(*) FILTER (WHERE r.sentiment IS NOT NULL AND abs(r.sentiment) < 0.25) / count(r.sentiment)
       END AS share
FROM search_requests q LEFT JOIN ranking r USING (request_id) GROUP BY q.request_id"""

MEDIAN_ARTICLE_SQL = f"""{_RANKING}
SELECT request_id, n, rank, page_id, sentiment FROM (
  SELECT *, count(*) OVER (PARTITION BY request_id) AS n FROM ranking)
WHERE rank = n // 2 + 1"""

EXTREME_ARTICLES_SQL = f"""{_RANKING}
SELECT request_id, side, CAST(position AS INTEGER) AS position, page_id, sentiment FROM (
  SELECT request_id, 'positive' AS side, page_id, sentiment,
         row_number() OVER (PARTITION BY request_id ORDER BY sentiment DESC, page_id) AS position
  FROM ranking WHERE sentiment IS NOT NULL
  UNION ALL
  SELECT request_id, 'negative', page_id, sentiment,
         row_number() OVER (PARTITION BY request_id ORDER BY sentiment ASC, page_id)
  FROM ranking WHERE sentiment IS NOT NULL)
WHERE position <= 10"""

STRENGTH_RANKING_SQL = f"""{_RANKING}
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY abs(sentiment) DESC NULLS LAST,
                          sentiment DESC NULLS LAST, page_id) AS rank,
       page_id, sentiment, abs(sentiment) + 0.0 AS strength
FROM ranking"""

SCORE_HISTOGRAM_SQL = f"""{_RANKING}
SELECT request_id, CAST(b AS INTEGER) AS bin, CAST(round(-1.0 + b * 0.1, 1) AS DOUBLE) AS bin_low, count(*) AS articles
FROM (SELECT request_id,
             least(greatest((CAST(round(sentiment * 10000) AS BIGINT) + 10000) // 1000, 0), 19) AS b
      FROM ranking WHERE sentiment IS NOT NULL)
GROUP BY request_id, b"""

REQUEST_SUMMARY_SQL = f"""{_RANKING}
SELECT q.request_id, q.request, count(r.page_id) AS articles, count(r.sentiment) AS scored,
       round(avg(r.sentiment), 3) + 0.0 AS mean_sentiment,
       CASE WHEN count(r.sentiment) > 0 THEN
         count(*) FILTER (WHERE r.sentiment IS NOT NULL AND abs(r.sentiment) < 0.25) / count(r.sentiment)
       END AS neutral_share,
       min(r.sentiment) AS min_sentiment, max(r.sentiment) AS max_sentiment,
       count(*) FILTER (WHERE r.sentiment > 0) AS positive,
       count(*) FILTER (WHERE r.sentiment < 0) AS negative
FROM search_requests q LEFT JOIN ranking r USING (request_id) GROUP BY q.request_id, q.request"""

# Score files: finished .json files only, one row per non-blank JSON object piece.
_SCORE_ROWS = r"""
pieces AS (
  SELECT path, unnest(string_split(line, chr(10))) AS piece FROM score_lines
  WHERE regexp_matches(path, '\.json$') AND NOT regexp_matches(path, '(^|/)[_.]')),
cleaned AS (
  SELECT path, regexp_replace(piece, '(:\s*)NaN(\s*[,}])', '\1null\2', 'g') AS piece FROM pieces
  WHERE regexp_replace(piece, '\s', '', 'g') <> ''),
score_rows AS (
  SELECT regexp_extract(path, '(?:^|/)responses/([^/]*)', 1) AS request, path,
         json_extract_string(piece, '$.title') AS title, json_extract_string(piece, '$.url') AS url,
         CAST(json_extract(piece, '$.sentiment') AS DOUBLE) AS sentiment
  FROM cleaned
  WHERE regexp_matches(piece, '^\s*\{[\s\S]*\}\s*$') AND json_valid(piece) AND json_type(piece) = 'OBJECT')"""

READ_SCORES_SQL = f"""WITH {_SCORE_ROWS}
SELECT request, path, title, url, sentiment FROM score_rows"""

OBSERVE_SCORE_FILES_SQL = f"""WITH {_SCORE_ROWS}
SELECT request,
       row_number() OVER (PARTITION BY request ORDER BY sentiment DESC NULLS LAST, url NULLS FIRST,
                          title NULLS FIRST, path NULLS FIRST) AS rank,
       title, url, sentiment,
       round(avg(sentiment) OVER (PARTITION BY request), 3) + 0.0 AS mean_sentiment
FROM score_rows"""

# Landed lines: valid JSON objects; the stream counts each identity once
# (the first landed of its valid copies).
_LINES = r"""
valid_lines AS (
  SELECT request, file_name, line_no, landed_at, value FROM article_lines
  WHERE regexp_matches(value, '^\s*\{[\s\S]*\}\s*$') AND json_valid(value) AND json_type(value) = 'OBJECT'),
first_lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request, file_name, line_no ORDER BY landed_at, value) AS rn
    FROM valid_lines) WHERE rn = 1),
stream_rows AS (
  SELECT request, file_name, line_no,
         json_extract_string(value, '$.title') AS title, json_extract_string(value, '$.url') AS url,
         json_extract_string(value, '$.text') AS text
  FROM first_lines)"""

_STREAM_SCORED = f"""WITH {_LINES},
docs AS (SELECT struct_pack(r := request, f := file_name, l := line_no) AS id, text FROM stream_rows),
{_HITS},
stream_scores AS (
  SELECT s.request, s.file_name, s.line_no, s.title, s.url, sc.sentiment
  FROM stream_rows s JOIN scores sc ON sc.id = struct_pack(r := s.request, f := s.file_name, l := s.line_no))"""

STREAM_ARTICLES_SQL = f"""WITH {_LINES}
SELECT request, file_name, line_no, title, url, text FROM stream_rows"""

STREAM_SCORES_SQL = f"""{_STREAM_SCORED}
SELECT request, file_name, line_no, title, url, sentiment FROM stream_scores"""

STREAM_PROGRESS_SQL = f"""{_STREAM_SCORED}
SELECT request, count(*) AS scored FROM stream_scores GROUP BY request"""

STREAM_MEAN_SQL = f"""{_STREAM_SCORED}
SELECT request, count(sentiment) AS scored, round(avg(sentiment), 3) + 0.0 AS mean_sentiment
FROM stream_scores GROUP BY request"""

STREAM_NEUTRAL_SHARE_SQL = f"""{_STREAM_SCORED}
SELECT request, count(sentiment) AS scored,
       count(*) FILTER (WHERE abs(sentiment) < 0.25) AS neutral,
       CASE WHEN count(sentiment) > 0 THEN count(*) FILTER (WHERE abs(sentiment) < 0.25) / count(sentiment) END AS share
FROM stream_scores GROUP BY request"""

_FILE_NO = "CAST(regexp_extract(file_name, '^(\\d+)', 1) AS BIGINT)"

STREAM_RANKING_SQL = f"""{_STREAM_SCORED}
SELECT request, rank, file_name, line_no, title, url, sentiment FROM (
  SELECT *, row_number() OVER (PARTITION BY request ORDER BY sentiment DESC, {_FILE_NO}, line_no) AS rank
  FROM stream_scores WHERE sentiment IS NOT NULL) WHERE rank <= 10"""

STREAM_EXTREMES_SQL = f"""{_STREAM_SCORED}
SELECT request, rank, file_name, line_no, title, sentiment FROM (
  SELECT *, row_number() OVER (PARTITION BY request ORDER BY sentiment ASC, {_FILE_NO}, line_no) AS rank
  FROM stream_scores WHERE sentiment IS NOT NULL) WHERE rank <= 10"""

STREAM_REQUEST_RANKING_SQL = f"""{_STREAM_SCORED}
SELECT request,
       row_number() OVER (PARTITION BY request ORDER BY sentiment DESC NULLS LAST, {_FILE_NO}, line_no) AS rank,
       file_name, line_no, title, url, sentiment,
       round(avg(sentiment) OVER (PARTITION BY request), 3) + 0.0 AS request_mean
FROM stream_scores"""

STREAM_UNTIL_COMPLETE_SQL = f"""{_STREAM_SCORED},
expected AS (SELECT request, count(DISTINCT (file_name, line_no)) AS expected FROM valid_lines GROUP BY request)
SELECT e.request, coalesce(p.scored, 0) AS scored, e.expected, coalesce(p.scored, 0) >= e.expected AS complete
FROM expected e LEFT JOIN (SELECT request, count(*) AS scored FROM stream_scores GROUP BY request) p USING (request)"""

WRITE_SCORES_SQL = f"""WITH {_LINES},
read_rows AS (
  SELECT row_number() OVER () AS rid, request, json_extract_string(value, '$.title') AS title,
         json_extract_string(value, '$.url') AS url, json_extract_string(value, '$.text') AS text
  FROM valid_lines),
docs AS (SELECT rid AS id, text FROM read_rows),
{_HITS}
SELECT r.request, r.title, r.url, s.sentiment FROM read_rows r JOIN scores s ON s.id = r.rid"""

SCORE_CUSTOM_SQL = f"""WITH RECURSIVE {_PAGES}
SELECT page_id, title, url,
       CASE WHEN text IS NULL THEN NULL ELSE
         (length(text) - length(replace(text, '!', ''))) / (1 + length(text) - length(replace(text, '!', '')))
       END AS sentiment
FROM articles"""

TOKENIZE_SQL = r"""
WITH posts AS (
  SELECT post_id, regexp_split_to_array(lower(text), '[\t\n\x0B\f\r ]') AS a
  FROM labeled_posts WHERE target IS NOT NULL AND text IS NOT NULL),
trail AS (
  SELECT post_id, a, coalesce(list_position(list_transform(list_reverse(a), lambda x: x <> ''), true), 0) AS k
  FROM posts)
SELECT post_id, CASE WHEN k = 0 THEN [] ELSE a[1:len(a) - k + 1] END AS words FROM trail"""

APPROX_FREQUENT_TERMS_SQL = f"""WITH RECURSIVE {_PAGES},
w AS (SELECT unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}]+')) AS term FROM articles
      WHERE text IS NOT NULL),
c AS (SELECT term, count(*) AS est_count FROM w GROUP BY term)
SELECT term, est_count FROM c WHERE est_count >= (SELECT count(*) FROM w) * CAST(0.0015 AS DOUBLE)"""

REQUEST_OVERLAP_SQL = f"""WITH RECURSIVE {_PAGES}, {_SELECTION},
sets AS (SELECT DISTINCT request_id, page_id FROM selection),
sizes AS (SELECT request_id, count(*) AS n FROM sets GROUP BY request_id),
pairs AS (
  SELECT a.request_id AS request_a, b.request_id AS request_b, count(*) AS shared
  FROM sets a JOIN sets b ON a.page_id = b.page_id AND a.request_id < b.request_id
  GROUP BY a.request_id, b.request_id)
SELECT p.request_a, p.request_b, p.shared, p.shared / (sa.n + sb.n - p.shared) AS jaccard
FROM pairs p JOIN sizes sa ON sa.request_id = p.request_a JOIN sizes sb ON sb.request_id = p.request_b"""

TERM_CONTRIBUTIONS_SQL = f"""{_RANKING},
per AS (
  SELECT r.request_id, h.term, count(*) AS occurrences, count(*) * any_value(h.valence) + 0.0 AS valence_sum
  FROM ranking r JOIN hits h ON h.id = r.page_id GROUP BY r.request_id, h.term)
SELECT request_id, CAST(position AS INTEGER) AS position, term, occurrences, valence_sum FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY abs(valence_sum) DESC, term) AS position
  FROM per) WHERE position <= 20"""

CLEAN_MARKUP_SQL = f"""WITH RECURSIVE
src AS (SELECT row_number() OVER () AS rid, page_id, rev_id, wikitext FROM wiki_pages),
tmpl(rid, t, n) AS (
  SELECT rid, regexp_replace(wikitext, '<!--[\\s\\S]*?-->', '', 'g'), 0 FROM src WHERE wikitext IS NOT NULL
  UNION ALL
  SELECT rid, regexp_replace(t, '{INNER_TEMPLATE}', '', 'g'), n + 1 FROM tmpl
  WHERE regexp_matches(t, '{INNER_TEMPLATE}')),
untemplated AS (SELECT rid, t FROM tmpl WHERE NOT regexp_matches(t, '{INNER_TEMPLATE}'))
SELECT s.page_id, s.rev_id, {_clean('u.t')} AS text FROM src s LEFT JOIN untemplated u USING (rid)"""

READ_RAW_LABELED_CSV_SQL = """SELECT target, nullif(text, '') AS text FROM labeled_posts"""

# Store of one selection per request text: the last row, in submission order,
# that writes (the first row of its text, or any row forcing a rewrite).
_WRITERS = """
ordered AS (
  SELECT request_id, request, force_rewrite, batch_size,
         row_number() OVER (PARTITION BY request ORDER BY submitted_at, request_id) AS k,
         row_number() OVER (PARTITION BY request ORDER BY submitted_at DESC, request_id DESC) AS back
  FROM search_requests),
writing AS (
  SELECT *, row_number() OVER (PARTITION BY request ORDER BY k DESC) AS last
  FROM ordered WHERE force_rewrite OR k = 1),
writers AS (SELECT request_id, request, batch_size FROM writing WHERE last = 1)"""

MATERIALIZE_REQUEST_SQL = f"""WITH RECURSIVE {_PAGES}, {_SELECTION}, {_WRITERS}
SELECT w.request, w.request_id AS writer_id, s.rank, s.page_id
FROM writers w JOIN selection s ON s.request_id = w.request_id"""

_BATCHES = """
sel_text AS (
  SELECT s.request_id, s.rank, s.page_id, a.title, a.url, a.text, q.batch_size,
         count(*) OVER (PARTITION BY s.request_id) AS total
  FROM selection s JOIN articles a USING (page_id) JOIN search_requests q USING (request_id)),
batched AS (
  SELECT *, CAST(least(CAST(ceil(rank / batch_size) AS BIGINT) * batch_size, total) AS VARCHAR) || '.json' AS file_name,
         CAST(rank - (CAST(ceil(rank / batch_size) AS BIGINT) - 1) * batch_size AS INTEGER) AS line_no
  FROM sel_text)"""

WRITE_ARTICLE_BATCHES_SQL = f"""WITH RECURSIVE {_PAGES}, {_SELECTION}, {_BATCHES}
SELECT request_id, file_name, CAST(count(*) AS INTEGER) AS lines, min(rank) AS first_rank, max(rank) AS last_rank
FROM batched GROUP BY request_id, file_name"""

FETCH_REQUEST_ARTICLES_SQL = f"""WITH RECURSIVE {_PAGES}, {_SELECTION}, {_WRITERS}, {_BATCHES}
SELECT q.request_id, b.file_name, b.line_no, b.page_id, b.title, b.url, b.text
FROM (SELECT o.request_id, max_by(w.request_id, w.k) AS writer
      FROM ordered o JOIN writing w ON w.request = o.request AND w.k <= o.k GROUP BY o.request_id) q
JOIN batched b ON b.request_id = q.writer"""

ADD_EDITED_COPIES_SQL = f"""WITH
files AS (
  SELECT file_name, json_extract_string(body, '$.title') AS title,
         json_extract_string(body, '$.link') AS url, json_extract_string(body, '$.text') AS text
  FROM eval_articles
  WHERE suffix(file_name, '.json') AND regexp_matches(body, '^\\s*\\{{[\\s\\S]*\\}}\\s*$')
    AND json_valid(body) AND json_type(body) = 'OBJECT'),
docs AS (SELECT file_name AS id, text FROM files),
{_HITS},
ranked AS (
  SELECT f.*, row_number() OVER (ORDER BY s.sentiment DESC NULLS LAST, f.title NULLS FIRST) AS rank,
         count(*) OVER () AS n
  FROM files f JOIN scores s ON s.id = f.file_name),
median AS (SELECT text FROM ranked WHERE rank = n // 2 + 1)
SELECT 'original' AS kind, title, url, text FROM files
UNION ALL
SELECT 'edited', t.title, '', m.text || replace(t.template, '{{0}}', 'Velmora')
FROM median m, edit_templates t"""

ROC_AUC_SQL = f"""WITH
posts AS (
  SELECT row_number() OVER () AS rid, target, text FROM labeled_posts
  WHERE target IN (0, 4) AND text IS NOT NULL),
docs AS (SELECT rid AS id, text FROM posts),
{_HITS},
by_score AS (
  SELECT s.sentiment AS score, count(*) FILTER (WHERE p.target = 4) AS pos,
         count(*) FILTER (WHERE p.target = 0) AS neg
  FROM posts p JOIN scores s ON s.id = p.rid GROUP BY s.sentiment),
cum AS (
  SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM by_score)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
         CAST(sum(pos * (below + 0.5 * neg)) AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM cum"""

# Sentences: cut after every run of . ! ? followed by white space, then glue a
# piece to the next when its last token is an initial or a listed abbreviation
# ending in a single '.'; sentences are trimmed and empty ones dropped.
# A private-use character marks candidate cuts; it does not occur in text.
_MARK = "\ue000"
_GUARD = ("(?i)^(?:\\p{L}|e\\.g|i\\.e|etc|st|mr|mrs|dr|approx|vs)\\.$")
_SENTENCES = f"""
marked AS (
  SELECT page_id, string_split(regexp_replace(text, '([.!?])({WS}+)', '\\1{_MARK}\\2', 'g'), '{_MARK}') AS parts
  FROM articles WHERE text IS NOT NULL),
pieces AS (
  SELECT page_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS k, len(parts) AS n FROM marked),
breaks AS (
  SELECT *, CASE WHEN k < n AND NOT regexp_matches(regexp_extract(piece, '([^{WS[1:-1]}]+)$', 1), '{_GUARD}')
                 THEN 1 ELSE 0 END AS brk
  FROM pieces),
grouped AS (
  SELECT *, coalesce(sum(brk) OVER (PARTITION BY page_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS g
  FROM breaks),
joined AS (
  SELECT page_id, g, regexp_replace(string_agg(piece, '' ORDER BY k), '^{WS}+|{WS}+$', '', 'g') AS sentence
  FROM grouped GROUP BY page_id, g),
sentences AS (
  SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY g) AS INTEGER) AS sentence_no, sentence
  FROM joined WHERE sentence <> '')"""

SPLIT_SENTENCES_SQL = f"""WITH RECURSIVE {_PAGES}, {_SENTENCES}
SELECT page_id, sentence_no, sentence FROM sentences"""

_SENTENCE_SCORED = f"""WITH RECURSIVE {_PAGES}, {_SENTENCES},
docs AS (SELECT struct_pack(p := page_id, s := sentence_no) AS id, sentence AS text FROM sentences),
{_HITS}"""

SENTENCE_SCORES_SQL = f"""{_SENTENCE_SCORED}
SELECT s.page_id, s.sentence_no, s.sentence, sc.sentiment
FROM sentences s JOIN scores sc ON sc.id = struct_pack(p := s.page_id, s := s.sentence_no)"""

SCORE_BY_SENTENCE_SQL = f"""{_SENTENCE_SCORED}
SELECT a.page_id, m.sentiment FROM articles a LEFT JOIN (
  SELECT id.p AS page_id, avg(sentiment) AS sentiment FROM scores GROUP BY id.p) m USING (page_id)"""

TOPIC_BIAS_SQL = f"""{_SENTENCE_SCORED},
means AS (SELECT id.p AS page_id, avg(sentiment) AS s FROM scores GROUP BY id.p),
members AS (
  SELECT DISTINCT l.page_id, lower(trim(l.category)) AS category, m.s
  FROM category_links l JOIN means m USING (page_id) WHERE m.s IS NOT NULL),
others AS (
  SELECT a.page_id, a.category, avg(b.s) AS s
  FROM members a JOIN members b ON a.category = b.category AND a.page_id <> b.page_id GROUP BY a.page_id, a.category),
expected AS (SELECT page_id, count(*) AS categories, avg(s) AS e FROM others GROUP BY page_id)
SELECT page_id, title, categories, round(s, 8) + 0.0 AS sentiment, round(e, 8) + 0.0 AS expected,
       round(s - e, 8) + 0.0 AS deviation
FROM expected JOIN means USING (page_id) JOIN articles USING (page_id)"""

CONCEPT_SENTIMENT_SQL = f"""{_SENTENCE_SCORED},
targets AS (
  SELECT DISTINCT unnest(regexp_extract_all(wikitext, '\\[\\[([^\\[\\]|:]*)(?:\\||\\]\\])', 1)) AS t FROM heads WHERE ns = 0),
names AS (
  SELECT array_to_string(regexp_extract_all(split_part(t, '#', 1), '[\\p{{L}}\\p{{N}}]+'), ' ') AS n FROM targets),
concepts AS (SELECT DISTINCT upper(n[1]) || n[2:] AS concept FROM names WHERE n <> ''),
spaced AS (
  SELECT s.page_id, sc.sentiment,
         ' ' || array_to_string(regexp_extract_all(s.sentence, '[\\p{{L}}\\p{{N}}]+'), ' ') || ' ' AS w
  FROM sentences s JOIN scores sc ON sc.id = struct_pack(p := s.page_id, s := s.sentence_no))
SELECT concept, count(DISTINCT page_id) AS articles, count(*) AS sentences,
       round(CAST(sum(CAST(sentiment AS DECIMAL(20,4))) AS DOUBLE) / count(sentiment), 3) + 0.0 AS mean_sentiment
FROM concepts JOIN spaced ON contains(w, ' ' || concept || ' ') GROUP BY concept"""

SCORE_CORPUS_SQL = f"""{_SCORED}
SELECT a.page_id, a.rev_id, a.title, a.url, s.sentiment FROM articles a JOIN scores s ON s.id = a.page_id"""

BUILD_SEARCH_INDEX_SQL = f"""WITH RECURSIVE {_PAGES},
w AS (SELECT page_id, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}]+')) AS term FROM articles
      WHERE text IS NOT NULL)
SELECT term, page_id, count(*) AS hits FROM w GROUP BY term, page_id"""

RELEVANCE_SEARCH_SQL = f"""WITH RECURSIVE {_PAGES},
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request, page_id ORDER BY received_at DESC, relevance DESC NULLS LAST) AS rn
    FROM search_hits) WHERE rn = 1),
ranked AS (
  SELECT q.request_id, q.max_pages, a.page_id, a.title, a.url, h.relevance,
         row_number() OVER (PARTITION BY q.request_id ORDER BY h.relevance DESC NULLS LAST, a.page_id) AS rank
  FROM search_requests q JOIN newest h USING (request) JOIN articles a USING (page_id) WHERE NOT q.is_category)
SELECT request_id, rank, page_id, title, url, relevance FROM ranked WHERE max_pages IS NULL OR rank <= max_pages"""

EDIT_SENTIMENT_CHANGES_SQL = f"""WITH RECURSIVE
heads AS (
  SELECT page_id, ns FROM (
    SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY rev_id DESC, fetched_at DESC, ns DESC) AS rn
    FROM wiki_pages) WHERE rn = 1),
src AS (
  SELECT struct_pack(p := page_id, r := rev_id) AS id, title, wikitext FROM (
    SELECT *, row_number() OVER (PARTITION BY page_id, rev_id ORDER BY fetched_at DESC, title DESC, wikitext DESC NULLS LAST) AS rn
    FROM wiki_pages) WHERE rn = 1 AND page_id IN (SELECT page_id FROM heads WHERE ns = 0)),
tmpl(id, t, n) AS (
  SELECT id, regexp_replace(wikitext, '<!--[\\s\\S]*?-->', '', 'g'), 0 FROM src WHERE wikitext IS NOT NULL
  UNION ALL
  SELECT id, regexp_replace(t, '{INNER_TEMPLATE}', '', 'g'), n + 1 FROM tmpl WHERE regexp_matches(t, '{INNER_TEMPLATE}')),
untemplated AS (SELECT id, t FROM tmpl WHERE NOT regexp_matches(t, '{INNER_TEMPLATE}')),
docs AS (SELECT s.id, {_clean('u.t')} AS text FROM src s LEFT JOIN untemplated u USING (id)),
{_HITS},
edits AS (
  SELECT id.p AS page_id, id.r AS rev_id, lag(id.r) OVER w AS previous_rev_id, title,
         lag(sentiment) OVER w AS before, sentiment AS after
  FROM scores JOIN src USING (id) WINDOW w AS (PARTITION BY id.p ORDER BY id.r))
SELECT *, round(after - before, 4) + 0.0 AS change,
       CASE WHEN before IS NOT NULL AND after IS NOT NULL THEN abs(before) < 0.25 AND abs(after) >= 0.25 END AS lost_neutrality
FROM edits WHERE previous_rev_id IS NOT NULL"""

_OLD_RANKING = _RANKING.replace("WITH RECURSIVE", """WITH RECURSIVE
wiki_pages AS (SELECT * FROM main.wiki_pages WHERE fetched_at < TIMESTAMP '2026-03-17 00:00:00'),""", 1)

RANKING_CHANGES_SQL = f"""
SELECT request_id, page_id, coalesce(n.title, o.title) AS title, o.rank AS old_rank, n.rank AS new_rank,
       o.sentiment AS old_sentiment, n.sentiment AS new_sentiment,
       CASE WHEN o.rank IS NULL THEN 'entered' WHEN n.rank IS NULL THEN 'left'
            WHEN o.sentiment IS DISTINCT FROM n.sentiment THEN 'rescored'
            WHEN o.rank <> n.rank THEN 'moved' ELSE 'same' END AS change
FROM ({_OLD_RANKING} SELECT * FROM ranking) o
FULL JOIN ({_RANKING} SELECT * FROM ranking) n USING (request_id, page_id)"""

SUBJECT_ADJUSTED_RANKING_SQL = f"""{_RANKING},
own AS (
  SELECT r.request_id, h.term, count(DISTINCT r.page_id) AS articles, count(*) AS n
  FROM ranking r JOIN hits h ON h.id = r.page_id GROUP BY r.request_id, h.term),
overall AS (SELECT term, count(*) AS n FROM hits GROUP BY term),
subject AS (
  SELECT o.request_id, o.term FROM own o JOIN overall a USING (term)
  JOIN (SELECT request_id, sum(n) AS size FROM own GROUP BY request_id) s USING (request_id)
  WHERE o.articles >= 5 AND o.n * (SELECT sum(n) FROM overall) >= 2 * a.n * s.size),
free AS (
  SELECT q.request_id, l.term, l.valence FROM search_requests q, lex l
  WHERE NOT EXISTS (SELECT 1 FROM subject s WHERE s.request_id = q.request_id AND s.term = l.term)),
free_hits AS (
  SELECT r.request_id, c.*, coalesce(k.valence, l.valence) AS valence
  FROM ranking r JOIN ctx2 c ON c.id = r.page_id
  LEFT JOIN free k ON k.request_id = r.request_id AND k.term = c.key
  LEFT JOIN free l ON k.term IS NULL AND l.request_id = r.request_id AND l.term = lower(c.tok)
  WHERE coalesce(k.term, l.term) IS NOT NULL),
free_rules AS ({_rules('free_hits')}),
free_sums AS (
  SELECT request_id, id, s + sign(s) * (0.292 * least(4, length(text) - length(replace(text, '!', '')))) AS s2
  FROM (SELECT request_id, id, any_value(text) AS text, CAST(sum(CAST(v AS DECIMAL(24,12))) AS DOUBLE) AS s
        FROM free_rules GROUP BY request_id, id)),
adjusted AS (
  SELECT r.request_id, r.page_id, r.title, r.sentiment AS plain_sentiment,
         CASE WHEN r.sentiment IS NOT NULL THEN coalesce(round(f.s2 / sqrt(f.s2 * f.s2 + 15.0), 4), 0.0) + 0.0 END AS sentiment
  FROM ranking r LEFT JOIN free_sums f ON f.request_id = r.request_id AND f.id = r.page_id)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY sentiment DESC NULLS LAST, page_id) AS rank,
       page_id, title, plain_sentiment, sentiment
FROM adjusted"""

LIVE_REQUEST_RANKING_SQL = f"""{_RANKING}
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY sentiment DESC NULLS LAST, url NULLS FIRST, title NULLS FIRST) AS rank,
       title, url, sentiment, round(avg(sentiment) OVER (PARTITION BY request_id), 3) + 0.0 AS mean_sentiment
FROM ranking"""

RECONCILE_SCORES_SQL = f"""WITH {_LINES}, {_SCORE_ROWS},
sides AS (
  SELECT request, coalesce(json_extract_string(value, '$.url'), '') AS url, 1 AS a, 0 AS s, 0 AS v FROM valid_lines
  UNION ALL SELECT request, coalesce(url, ''), 0, 1, CASE WHEN sentiment IS NULL THEN 0 ELSE 1 END FROM score_rows)
SELECT request, url, CAST(sum(a) AS BIGINT) AS landed, CAST(sum(s) AS BIGINT) AS scored,
       CASE WHEN sum(a) = 0 THEN 'orphan' WHEN sum(v) = 0 THEN 'unscored' ELSE 'scored' END AS status
FROM sides GROUP BY request, url"""

LEXICON_CANDIDATES_SQL = f"""WITH
posts AS (
  SELECT row_number() OVER () AS id, target = 4 AS up, text FROM labeled_posts WHERE target IN (0, 4) AND text IS NOT NULL),
w AS (
  SELECT DISTINCT id, up, regexp_replace(lower(tok), '^[^\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+$', '', 'g') AS word
  FROM (SELECT id, up, unnest(regexp_split_to_array(text, '{WS}+')) AS tok FROM posts)),
c AS (
  SELECT word, count(*) FILTER (WHERE up) AS positive, count(*) FILTER (WHERE NOT up) AS negative FROM w
  WHERE word <> '' AND word NOT IN (SELECT term FROM lexicon_terms) GROUP BY word HAVING count(*) >= 5)
SELECT word, positive, negative,
       ln(((positive + 1) / ((SELECT count(*) FROM posts WHERE up) + 1))
          / ((negative + 1) / ((SELECT count(*) FROM posts WHERE NOT up) + 1))) AS weight
FROM c"""
