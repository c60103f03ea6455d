"""Reference SQL for the message jobs, written for DuckDB over a ``tweets`` view.

Each constant is named for what it computes; tests compare them with the
Spark plans row for row.
"""

_MESSAGES = "m AS (SELECT DISTINCT ON (tweet_id) tweet_id, posted_at, text FROM tweets)"

# Hashtag: '#' and a maximal run of Unicode letters, decimal digits and '_', upper-cased.
_TAGS = (
    "occ AS (SELECT tweet_id, posted_at,"
    " upper(unnest(regexp_extract_all(coalesce(text, ''), '#[\\p{L}\\p{Nd}_]+'))) AS tag FROM m)"
)

TWEET_DEDUP_SQL = "SELECT DISTINCT tweet_id, posted_at, handle, lang, reply_to_id, text FROM tweets"

MENTION_COUNT_SQL = f"""WITH {_MESSAGES},
t AS (SELECT unnest(list_filter(regexp_split_to_array(coalesce(text, ''), '[ \\t\\n\\r\\f]+'),
                                lambda x: x LIKE '#_%')) AS tag FROM m)
SELECT tag, CAST(count(*) AS BIGINT) AS mentions FROM t GROUP BY tag"""

PLAYER_MENTIONS_SQL = f"""WITH {_MESSAGES}, {_TAGS}
SELECT tag, CAST(count(*) AS BIGINT) AS mentions, CAST(count(DISTINCT tweet_id) AS BIGINT) AS messages
FROM occ GROUP BY tag"""

HOURLY_MENTIONS_SQL = f"""WITH {_MESSAGES}, {_TAGS}
SELECT to_timestamp(CAST(floor(epoch(posted_at) / 3600) * 3600 AS DOUBLE)) AS hour, tag,
       CAST(count(*) AS BIGINT) AS mentions
FROM occ GROUP BY 1, 2"""

PLAYER_PAIRS_SQL = f"""WITH {_MESSAGES}, {_TAGS}, t AS (SELECT DISTINCT tweet_id, tag FROM occ),
n AS (SELECT tag, count(*) AS c FROM t GROUP BY tag)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS messages,
       count(*)::DOUBLE * (SELECT count(DISTINCT tweet_id) FROM t) / (any_value(x.c)::DOUBLE * any_value(y.c)) AS lift
FROM t a JOIN t b ON a.tweet_id = b.tweet_id AND a.tag < b.tag JOIN n x ON x.tag = a.tag JOIN n y ON y.tag = b.tag
GROUP BY 1, 2"""

MESSAGE_SEARCH_INDEX_SQL = f"""WITH {_MESSAGES},
w AS (SELECT tweet_id, upper(unnest(regexp_extract_all(coalesce(text, ''), '[\\p{{L}}\\p{{Nd}}_]+'))) AS word FROM m),
o AS (SELECT word, tweet_id, count(*) AS occurrences FROM w GROUP BY ALL),
n AS (SELECT word, count(*) AS n FROM o GROUP BY word)
SELECT word, tweet_id, occurrences, occurrences * ln((SELECT count(DISTINCT tweet_id) FROM o)::DOUBLE / n) AS weight
FROM o JOIN n USING (word)"""
