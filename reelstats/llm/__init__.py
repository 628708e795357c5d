"""Operations that turn raw crawled text into training data: filters, deduplication, packing."""
