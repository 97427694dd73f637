WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
shingles AS (
  SELECT DISTINCT doc_id, unnest(list_transform(
    range(1, greatest(len(words) - 4, 1) + 1), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
  FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (
  SELECT a.doc_id, b.doc_id AS other, count(*) AS n
  FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
  SELECT c.doc_id, c.other
  FROM common c JOIN sizes a ON a.doc_id = c.doc_id JOIN sizes b ON b.doc_id = c.other
  WHERE 100 * c.n >= 80 * (a.n + b.n - c.n)),
reached AS (
  SELECT doc_id, doc_id AS root FROM documents
  UNION
  SELECT other, root FROM reached JOIN links USING (doc_id) WHERE root < other)
SELECT doc_id, n AS n_shingles,
  (SELECT min(root) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
  (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
