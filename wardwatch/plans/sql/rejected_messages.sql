SELECT message_id, topic, payload, received_at, reason FROM checked_messages WHERE reason IS NOT NULL
