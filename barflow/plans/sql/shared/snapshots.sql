-- Per session with a usable model, every figure and label of the dashboard.
WITH inputs AS {live_set}
SELECT * FROM {dashboard_panels}
