SELECT msg_partition, msg_offset, payload FROM profile_messages
