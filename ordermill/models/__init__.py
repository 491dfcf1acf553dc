"""Models trained on the order history: shipping time, revenue, segments and recommendations."""
