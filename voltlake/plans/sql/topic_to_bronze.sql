SELECT * EXCLUDE (msg_partition, msg_offset, msg_ts, msg_value) FROM ${parsed_messages}
