"""End-to-end flows over stored layers: refreshes, upserts and the dashboard page."""
