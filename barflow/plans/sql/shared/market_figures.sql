-- Per session, the dashboard's figures and labels that need no model.
WITH inputs AS {live_set}
SELECT * FROM {market_panels}
