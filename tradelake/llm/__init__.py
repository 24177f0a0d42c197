"""Operations of a training-data pipeline: filtering, near duplicates, mixing, tokens, pages and archives."""
