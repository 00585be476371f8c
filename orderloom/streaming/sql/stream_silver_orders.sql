SELECT clean.*, message_id, changed_at FROM winning_messages WHERE change_type <> 'delete'
