SELECT symbol, session_date, n_bars, mae, rmse, mape, mae_grade, rmse_grade, mape_grade FROM {snapshots}
