SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(DISTINCT "offset") AS messages,
  max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing FROM message_log GROUP BY topic, "partition"
