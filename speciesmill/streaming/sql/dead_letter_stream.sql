-- uses: messages
SELECT msg_partition, msg_offset, appended_at, reason, payload FROM messages WHERE reason IS NOT NULL
