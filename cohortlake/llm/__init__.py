"""Operations of a language-model training-data pipeline over document tables."""
