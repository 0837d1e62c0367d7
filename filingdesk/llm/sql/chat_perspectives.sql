-- For conversations that fit into one part, and names that need no escaping.
WITH turns AS (
    SELECT DISTINCT conv_id, turn, role, coalesce(text, '') AS text FROM conversations),
messages AS (
    SELECT conv_id, speaker, role = speaker AS is_own,
        row_number() OVER (
            PARTITION BY conv_id, speaker
            ORDER BY turn NULLS FIRST, role NULLS FIRST, text) AS place,
        '<|im_start|>'
            || CASE role WHEN speaker THEN 'assistant' WHEN 'system' THEN role
                    ELSE concat_ws(' name=', 'user', role) END
            || chr(10) AS head,
        regexp_replace(text, '<\|(im_start|im_end)\|>', '<\1>', 'g') || '<|im_end|>' AS body
    FROM turns
    JOIN (SELECT DISTINCT conv_id, role AS speaker FROM turns WHERE role <> 'system')
        USING (conv_id)),
placed AS (
    SELECT *,
        (sum(length(head || body) + 1) OVER (PARTITION BY conv_id, speaker ORDER BY place) - 1)::INT
            AS stop
    FROM messages)
SELECT conv_id, speaker, 0::BIGINT AS part, count(*)::INT AS n_turns,
    string_agg(head || body || chr(10), '' ORDER BY place) AS text,
    list({'start': stop - length(body)::INT, 'end': stop} ORDER BY place) FILTER (is_own)
        AS loss_spans,
    (sum(length(body)) FILTER (is_own))::INT AS trained_chars
FROM placed
GROUP BY conv_id, speaker
