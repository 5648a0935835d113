"""DataFrame to DataFrame operators over messages, orders, counts and cells."""
