{{untasked_candidates}}
