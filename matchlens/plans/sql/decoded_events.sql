SELECT * EXCLUDE (msg_partition, msg_offset, broker_time, player_key, key_matches) FROM ${topic_batch_read}
