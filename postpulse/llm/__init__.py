"""Operations that turn a web corpus into language-model training data."""
