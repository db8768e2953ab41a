{{task_candidates}}
