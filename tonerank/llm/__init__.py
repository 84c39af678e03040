"""Operations for preparing language-model training data: filters, joins, searches and packing."""
