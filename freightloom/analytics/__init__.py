"""Analytics on shipments, customers and the delivery network over time."""
