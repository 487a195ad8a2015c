SELECT ts, arrived_at, unnest(string_split(text, ' ')) AS word FROM reviews
