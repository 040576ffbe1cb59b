-- What source_divergence returns, stated word by word and pair by pair.
WITH texts AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents
), words AS (
  SELECT lang, source, doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z\x{80}-\x{10FFFF}]+')) AS term
  FROM texts
), terms AS (
  SELECT lang, term, count(*) AS lang_count FROM words GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 30
), langs AS (
  SELECT lang, count(*) AS terms, sum(lang_count) AS lang_total FROM terms GROUP BY lang
), used AS (
  SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN terms USING (lang, term) GROUP BY lang, source, term
), sources AS (
  SELECT lang, source, coalesce(any_value(total), 0) AS total
  FROM (SELECT DISTINCT lang, source FROM texts)
  LEFT JOIN (SELECT lang, source, sum(n) AS total FROM used GROUP BY lang, source) USING (lang, source)
  GROUP BY lang, source
), prices AS (
  SELECT lang, source, term, coalesce(n, 0) AS n,
    1 + (1000000000 * (coalesce(n, 0) + 5)::HUGEINT) // (total + 5 * terms)::HUGEINT AS p,
    1 + (1000000000 * (lang_count + 5)::HUGEINT) // (lang_total + 5 * terms)::HUGEINT AS q
  FROM sources JOIN langs USING (lang) JOIN terms USING (lang) LEFT JOIN used USING (lang, source, term)
), pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
  FROM prices a JOIN prices b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source
  GROUP BY ALL
), parts AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs ON pairs.lang = a.lang AND pairs.source = a.source AND pairs.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM prices WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
  row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 50
