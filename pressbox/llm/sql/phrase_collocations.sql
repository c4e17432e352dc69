WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
  FROM documents, unnest(regexp_split_to_array(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[.,;:!?\x0A-\x0D]'
  )) AS split(piece)
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
runs AS (
  SELECT lang, unnest(flatten([
    [words[start:start + size - 1] FOR start IN range(1, len(words) - size + 2)]
    FOR size IN range(1, 6)
  ])) AS words
  FROM pieces
),
frequent AS (
  SELECT lang, words, array_to_string(words, ' ') AS phrase, count(*) AS a
  FROM runs GROUP BY lang, words HAVING a >= 100
),
cuts AS (
  SELECT *, unnest(range(1, len(words))) AS cut
  FROM frequent AS own
  WHERE NOT EXISTS (
    SELECT 1 FROM frequent AS longer
    WHERE longer.lang = own.lang AND len(longer.words) > len(own.words) AND longer.a >= own.a
      AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
  )
),
scored AS (
  SELECT cuts.lang, cuts.phrase, cuts.a, head.a AS l, rest.a AS r, n,
    (1000::HUGEINT * cuts.a * n // (head.a::HUGEINT * rest.a))::BIGINT AS score
  FROM cuts
  JOIN totals USING (lang)
  JOIN frequent AS head ON head.lang = cuts.lang AND head.words = cuts.words[:cut]
  JOIN frequent AS rest ON rest.lang = cuts.lang AND rest.words = cuts.words[cut + 1:]
  QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
  phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
