"""Reference DuckDB SQL for the catalog queries. Provides the expected results in tests; not optimized for scale."""

from tallyhouse.plans.catalog.titles import RELEASE_WORDS
from tallyhouse.plans.catalog.tracks import (
    AUDIO_FEATURES,
    NUMERIC_STRING_COLUMNS,
    RAW_TRACK_SCHEMA,
)

_LABELS = ("track_name", "artists_name", "music_key", "music_mode")
_NUMBERS = [name for name in RAW_TRACK_SCHEMA.names if name not in _LABELS]
_INTEGER_FIELDS = [name for name in _NUMBERS if name not in NUMERIC_STRING_COLUMNS]


def _parse_count_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[0-9]{{1,18}} *') THEN try_cast({text} AS BIGINT) END"


def _cleaned_tracks_cte(source: str) -> str:
    """Build the ``tracks`` CTE: ``source`` with string counts parsed and missing play counts imputed with the mean."""
    return f"""
parsed AS (
    SELECT * REPLACE ({_parse_count_sql("streams")} AS streams,
                      {_parse_count_sql("replace(in_radio_playlists, ',', '')")} AS in_radio_playlists,
                      {_parse_count_sql("replace(in_tag_charts, ',', '')")} AS in_tag_charts)
    FROM {source}
), tracks AS (
    SELECT * REPLACE (
               coalesce(streams, (SELECT sum(streams) // nullif(count(streams), 0) FROM parsed))::BIGINT
               AS streams),
           streams IS NULL AS streams_imputed
    FROM parsed
)"""


_TRACKS = f"WITH {_cleaned_tracks_cte('track_catalog')}"

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_ACCEPTED = rf"""
WITH file_lines AS (
    SELECT file_id, unnest(string_split_regex(file_text, '\r?\n')[2:]) || ',' AS line FROM track_files
), file_fields AS (
    SELECT file_id, [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
                     FOR f IN regexp_extract_all(line, '{_FIELD},', 1)] AS fields
    FROM file_lines WHERE regexp_full_match(line, '({_FIELD},){{24}}')
), named AS (
    SELECT file_id, {", ".join(f"fields[{index}] AS {name}" for index, name in enumerate(RAW_TRACK_SCHEMA.names, 1))}
    FROM file_fields
), accepted AS (
    SELECT * REPLACE ({", ".join(f"try_cast({name} AS BIGINT) AS {name}" for name in _INTEGER_FIELDS)})
    FROM named WHERE coalesce(regexp_full_match(COLUMNS({_INTEGER_FIELDS}), '-?[0-9]{{1,18}}'), true)
)"""

_CREDITS = """credits AS (
    SELECT row_id, trim(piece, ' ') AS artist
    FROM (SELECT row_id, unnest(string_split(artists_name, ',')) AS piece FROM track_catalog)
    WHERE trim(piece, ' ') <> ''
)"""

_TOP_TEN = f"""{_TRACKS}, top_ten AS (
    SELECT *, row_number() OVER (PARTITION BY metric ORDER BY metric_value DESC, row_id)::INT AS place
    FROM tracks UNPIVOT (metric_value FOR metric IN (in_main_playlists, in_main_charts, streams))
    QUALIFY place <= 10
)"""

_WORDS = f"""
WITH titles AS (
    SELECT row_id, [lower(w) FOR w IN string_split(regexp_replace(track_name, '[^A-Za-z ]', '', 'g'), ' ')
                    IF w NOT IN {("", *RELEASE_WORDS)}] AS forms
    FROM track_catalog
), kept AS (
    SELECT * FROM (SELECT row_id, generate_subscripts(forms, 1) AS place, unnest(forms) AS form FROM titles)
    WHERE form NOT IN (SELECT lower(word) FROM title_stopwords)
), occurrences AS (
    SELECT row_id, place, upper(form[1])
           || if(form LIKE '%s' AND form NOT LIKE '%ss' AND form[:-2] IN (SELECT form FROM kept),
                 form[2:-2], form[2:]) AS word
    FROM kept
), words AS (
    SELECT word, count(*) AS uses FROM occurrences GROUP BY word
), pairs AS (
    SELECT x.word AS first_word, y.word AS second_word, count(*) AS c, wx.uses AS a, wy.uses AS b,
           (SELECT count(*) FROM occurrences) AS n
    FROM occurrences x JOIN occurrences y ON x.row_id = y.row_id AND x.place + 1 = y.place
    JOIN words wx ON wx.word = x.word JOIN words wy ON wy.word = y.word
    GROUP BY x.word, y.word, wx.uses, wy.uses
), table_cells AS (
    SELECT first_word, second_word, c AS uses, unnest([c, a - c, b - c, n - a - b + c]) AS observed,
           unnest([a * b, a * (n - b), (n - a) * b, (n - a) * (n - b)]) / n AS expected
    FROM pairs WHERE a < n
), phrases AS (
    SELECT first_word, second_word, first_word || ' ' || second_word AS phrase, uses,
           2 * sum(observed * ln(observed / expected)) AS score
    FROM table_cells WHERE observed > 0 GROUP BY ALL HAVING score > 30
)"""

CSV_SCAN_SQL = f"{_ACCEPTED} SELECT * FROM accepted"

EXPLORATION_REPORT_SQL = f"""{_ACCEPTED}, {_cleaned_tracks_cte("accepted")}
SELECT released_year, count(*) AS tracks, count(*) FILTER (streams_imputed) AS imputed,
       avg(streams) AS mean_plays, avg(danceability_pct) AS mean_danceability, avg(energy_pct) AS mean_energy,
       max(streams) AS top_plays, min(track_name) FILTER (streams = most) AS top_track
FROM (SELECT *, max(streams) OVER (PARTITION BY released_year) AS most FROM tracks)
WHERE released_year IS NOT NULL GROUP BY released_year
"""

DUPLICATE_ROWS_SQL = f"""
SELECT row_id, min(row_id) OVER equals AS first_row_id, count(*) OVER equals AS copies
FROM track_catalog WINDOW equals AS (PARTITION BY {", ".join(RAW_TRACK_SCHEMA.names)})
QUALIFY row_id > first_row_id
"""

NON_NUMERIC_CELLS_SQL = r"""
SELECT row_id, column_name, cell_text
FROM track_catalog UNPIVOT (cell_text FOR column_name IN (streams, in_radio_playlists, in_tag_charts))
WHERE NOT regexp_full_match(cell_text, '(?i)[\s\v]*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf(inity)?)[\s\v]*')
"""

INCONSISTENT_TRACKS_SQL = f"""
WITH {_CREDITS}
SELECT row_id, 'impossible_date' AS problem FROM track_catalog
WHERE released_year + released_month + released_day IS NOT NULL
  AND (released_year NOT BETWEEN 1 AND 9999 OR try(make_date(released_year, released_month, released_day)) IS NULL)
UNION ALL
SELECT row_id, 'wrong_artist_count' FROM track_catalog LEFT JOIN credits USING (row_id)
WHERE artists_name IS NOT NULL GROUP BY row_id, artist_count HAVING count(DISTINCT artist) <> artist_count
UNION ALL
SELECT row_id, 'artist_named_twice' FROM credits GROUP BY row_id HAVING count(DISTINCT artist) < count(*)
"""

CLEAN_TRACKS_SQL = f"{_TRACKS} SELECT * FROM tracks"

COLUMN_PROFILE_SQL = _TRACKS + " UNION ALL ".join(
    [f"""
        SELECT '{name}' AS column_name, 'bigint' AS data_type,
               if('{name}' LIKE '%released%', 'Qualitative', 'Quantitative') AS kind, NULL::BIGINT AS uniques,
               min({name}) AS min_value, max({name}) AS max_value, avg({name}) AS mean_value,
               stddev_samp({name}) AS std_value, count(*) - count({name}) AS missing
        FROM tracks
        """ for name in _NUMBERS]
    + [f"""
        SELECT '{name}', 'string', 'Qualitative', count(DISTINCT [{name}]), NULL, NULL, NULL, NULL,
               count(*) - count({name})
        FROM tracks
        """ for name in _LABELS]
)

CORRELATION_MATRIX_SQL = f"""{_TRACKS}, cells AS (
    SELECT row_id, name, value FROM tracks UNPIVOT (value FOR name IN ({", ".join(_NUMBERS)}))
), measured AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS both_filled,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS correlation
    FROM cells a JOIN cells b USING (row_id) GROUP BY ALL
)
SELECT column_a, column_b, coalesce(both_filled, 0) AS tracks, correlation
FROM (SELECT column_a, unnest({_NUMBERS}) AS column_b FROM unnest({_NUMBERS}) AS names(column_a))
LEFT JOIN measured USING (column_a, column_b)
"""

CHART_OVERLAP_SQL = f"""{_TRACKS}, cells AS (
    SELECT row_id, name, (value > 0)::INT AS charted
    FROM tracks UNPIVOT (value FOR name IN (in_main_charts, in_store_charts, in_radio_charts, in_tag_charts))
)
SELECT a.name AS chart, b.name AS also_in, sum(a.charted)::BIGINT AS tracks,
       avg(b.charted) FILTER (a.charted = 1) AS share, share / nullif(avg(b.charted), 0) AS lift
FROM cells a JOIN cells b USING (row_id) WHERE a.name <> b.name GROUP BY a.name, b.name
"""

FEATURE_HISTOGRAMS_SQL = f"""
WITH cells AS (
    SELECT feature, 2 * value::HUGEINT AS doubled
    FROM track_catalog UNPIVOT (value FOR feature IN ({", ".join(AUDIO_FEATURES)}, bpm))
), ranges AS (
    SELECT feature, if(feature = 'bpm', 14, 30) AS bins, (min(doubled) = max(doubled))::INT AS margin,
           min(doubled) - margin AS low, max(doubled) + margin - low AS width
    FROM cells GROUP BY feature
), grid AS (
    SELECT *, unnest(generate_series(1, bins))::INT AS bin_no FROM ranges
)
SELECT feature, bin_no, (low + width * (bin_no - 1) / bins) / 2 AS bin_low,
       (low + width * bin_no / bins) / 2 AS bin_high,
       count(*) FILTER ((doubled - low) * bins >= width * (bin_no - 1)
                        AND ((doubled - low) * bins < width * bin_no OR bin_no = bins)) AS tracks
FROM grid JOIN cells USING (feature) GROUP BY ALL
"""

FEATURE_DENSITY_SQL = f"""
WITH cells AS (
    SELECT feature, value::DOUBLE AS v FROM track_catalog UNPIVOT (value FOR feature IN ({", ".join(AUDIO_FEATURES)}))
), grid AS (
    SELECT feature, min(v) AS a, max(v) AS b, stddev_samp(v) * pow(count(*), -0.2) AS h,
           unnest(range(200))::INT AS point_no
    FROM cells GROUP BY feature HAVING a < b
), curves AS (
    SELECT feature, point_no, a + point_no * (b - a) / 199 AS x,
           sum(n * exp(-pow((a + point_no * (b - a) / 199 - v) / h, 2) / 2) / (h * sqrt(2 * pi())))
               * (b - a) / 30 AS height
    FROM grid JOIN (SELECT feature, v, count(*) AS n FROM cells GROUP BY ALL) USING (feature)
    GROUP BY feature, point_no, a, b
)
SELECT feature, point_no, x, if(height < 1e-9, 0, height) AS curve FROM curves
"""

KEY_MODE_COUNTS_SQL = f"""{_TRACKS}, track_sets AS (
    SELECT 'all' AS track_set, music_key, music_mode FROM tracks
    UNION ALL (SELECT 'top30', music_key, music_mode FROM tracks ORDER BY streams DESC, row_id LIMIT 30)
)
SELECT track_set, column_name, label_text, count(*) AS tracks
FROM track_sets UNPIVOT (label_text FOR column_name IN (music_key, music_mode)) GROUP BY ALL
"""

RELEASE_COUNTS_SQL = """
SELECT column_name, released_value, count(*) AS tracks,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, released_value)::INT AS place
FROM track_catalog UNPIVOT (released_value FOR column_name IN (released_year, released_month, released_day))
GROUP BY column_name, released_value QUALIFY place <= 14
"""

ARTIST_COUNT_SHARE_SQL = """
WITH counts AS (
    SELECT artist_count, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, artist_count) AS position
    FROM track_catalog WHERE artist_count IS NOT NULL GROUP BY artist_count
)
SELECT if(position <= 3, artist_count::VARCHAR, 'other') AS artist_group, least(position, 4)::INT AS place,
       sum(n)::BIGINT AS tracks, 100 * sum(n) / sum(sum(n)) OVER () AS share_pct
FROM counts GROUP BY artist_group, place
"""

YEARLY_TRENDS_SQL = f"""{_TRACKS}
SELECT released_year, count(*) AS tracks, avg(streams) AS mean_plays,
       avg(danceability_pct) AS mean_danceability, avg(energy_pct) AS mean_energy
FROM tracks WHERE released_year IS NOT NULL GROUP BY released_year
"""

ARTIST_TRACK_COUNTS_SQL = f"""
WITH {_CREDITS}
SELECT artist, count(*) AS credits, row_number() OVER (ORDER BY count(*) DESC, artist)::INT AS place
FROM credits GROUP BY artist QUALIFY place <= 25
"""

ARTIST_TOTALS_SQL = f"""{_TRACKS}, {_CREDITS}, members AS (
    SELECT *, count(*) OVER (PARTITION BY row_id) AS credited FROM (SELECT DISTINCT * FROM credits)
)
SELECT artist, count(*) AS tracks, count(*) FILTER (credited = 1) AS solo_tracks,
       sum(streams)::BIGINT AS total_plays, first(row_id ORDER BY streams DESC, row_id) AS best_row_id,
       first(track_name ORDER BY streams DESC, row_id) AS best_track
FROM members JOIN tracks USING (row_id) GROUP BY artist
"""

COLLABORATION_GROUPS_SQL = f"""
WITH RECURSIVE {_CREDITS}, links AS (
    SELECT DISTINCT a.artist, b.artist AS partner FROM credits a JOIN credits b USING (row_id)
), labelled(artist, group_name) USING KEY (artist) AS (
    SELECT artist, min(partner) FROM links GROUP BY artist
    UNION ALL
    SELECT links.partner, min(changed.group_name)
    FROM labelled changed JOIN links USING (artist)
    JOIN recurring.labelled held ON held.artist = links.partner AND changed.group_name < held.group_name
    GROUP BY links.partner
)
SELECT artist, group_name, count(*) OVER (PARTITION BY group_name) AS group_size, count(*) - 1 AS partners
FROM labelled JOIN links USING (artist) GROUP BY artist, group_name
"""

TOP_ARTISTS_SQL = f"""{_TOP_TEN}
SELECT metric, artists_name, count(*) AS tracks, avg(metric_value) AS mean_value, min(place) AS best_place
FROM top_ten WHERE artists_name IS NOT NULL GROUP BY ALL
"""

TOP_TRACKS_SQL = (
    f"{_TOP_TEN} SELECT metric, place, row_id, track_name, metric_value FROM top_ten"
)

OLDEST_TRACKS_SQL = """
SELECT row_id, row_number() OVER (ORDER BY released_year, row_id) AS place,
       released_year, artists_name, track_name
FROM track_catalog WHERE released_year < 1960
"""

LARGEST_COLLABORATIONS_SQL = """
SELECT row_id, row_number() OVER (ORDER BY artist_count DESC, row_id)::INT AS place,
       track_name, artists_name, artist_count
FROM track_catalog WHERE artist_count IS NOT NULL QUALIFY place <= 13
"""

TOP_TRACK_PER_YEAR_SQL = f"""{_TRACKS}
SELECT released_year, row_id, track_name, streams AS plays
FROM tracks WHERE released_year IS NOT NULL AND streams IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY released_year ORDER BY streams DESC, row_id) = 1
"""

TITLE_WORDS_SQL = f"""{_WORDS}
SELECT word, uses, uses / max(uses) OVER () AS weight, row_number() OVER (ORDER BY uses DESC, word)::INT AS place
FROM words QUALIFY place <= 200
"""

TITLE_PHRASES_SQL = f"{_WORDS} SELECT phrase, uses, score FROM phrases"

WORD_CLOUD_TERMS_SQL = f"""{_WORDS}, terms AS (
    SELECT phrase AS term, uses FROM phrases
    UNION ALL
    SELECT word, (uses - (SELECT coalesce(sum(p.uses), 0) FROM phrases p WHERE first_word = word)
                       - (SELECT coalesce(sum(p.uses), 0) FROM phrases p WHERE second_word = word))::BIGINT
    FROM words
)
SELECT term, uses, uses / max(uses) OVER () AS weight, row_number() OVER (ORDER BY uses DESC, term)::INT AS place
FROM terms WHERE uses > 0 QUALIFY place <= 200
"""
