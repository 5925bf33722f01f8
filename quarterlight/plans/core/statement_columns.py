"""Measure columns for each of the 11 statement tables, in published schema order."""

STATEMENT_COLUMNS = {
    "income_statement": """
        revenue sales_and_services_revenue cost_of_goods_sold cost_of_goods_and_services_sold gross_profit
        operating_expenses selling_general_and_admin_expense research_and_development_expense other_operating_expenses
        operating_income non_operating_income_loss other_non_operating_income_loss pretax_income income_tax_expense
        net_income earnings_for_common average_shares_basic eps eps_continuing_operations shares_for_diluted_eps
        diluted_eps diluted_eps_continuing_operations ebitda ebitda_margin ebita ebit gross_margin operating_margin
        profit_margin net_interest_expense interest_income interest_expense dividends_per_share depreciation_expense
        discontinued_operations extraordinary_items_and_accounting_changes other_operating_income
    """.split(),
    "balance_sheet": """
        cash_and_short_term_investments cash_and_near_cash accounts_and_notes_receivable accounts_receivable
        other_current_assets current_assets net_fixed_assets gross_fixed_assets goodwill disclosed_intangibles
        other_intangible_assets other_non_current_assets total_non_current_assets total_assets
        accounts_payable_and_accruals accrued_liabilities short_term_borrowings short_term_debt
        other_current_liabilities short_term_deferred_revenue current_liabilities long_term_borrowings
        non_current_liabilities total_liabilities common_equity_and_apic common_stock additional_paid_in_capital
        treasury_stock_amount retained_earnings other_shareholder_equity equity_before_minority_interest
        minority_interest total_equity total_liabilities_and_equity shares_outstanding total_capital_leases net_debt
        net_debt_to_shareholder_equity tangible_common_equity_ratio current_ratio cash_conversion_cycle
        long_term_investments taxes_payable inventories preferred_equity_and_hybrid_capital
    """.split(),
    "cash_flow": """
        ebitda ebitda_margin free_cash_flow_firm price_to_free_cash_flow non_cash_items other_non_cash_adjustments
        cash_from_operations other_investing_activities cash_from_investing_activities other_financing_activities
        cash_from_financing_activities net_change_in_cash free_cash_flow free_cash_flow_equity cash_flow_to_net_income
        free_cash_flow_per_share
    """.split(),
    "enterprise_value": """
        market_cap cash_and_near_cash minority_interest short_and_long_term_debt enterprise_value total_capital
        total_debt_to_total_capital total_debt_to_enterprise_value ev_to_ttm_sales diluted_market_cap
        diluted_enterprise_value ev_to_shares_outstanding ttm_sales ttm_ebitda ttm_operating_income ttm_cash_flow_firm
        ttm_free_cash_flow_firm preferred_equity_and_hybrid_capital
    """.split(),
    "multiples": """
        average_pe_ratio pe_ratio_high_close_price pe_ratio_low_close_price price_to_book average_price_to_book
        high_price_to_book low_price_to_book price_to_tangible_book average_price_to_tangible_book
        high_price_to_tangible_book low_price_to_tangible_book price_to_sales average_price_to_sales
        high_price_to_sales low_price_to_sales ev_to_ttm_sales average_ev_to_ttm_sales high_ev_to_ttm_sales
        low_ev_to_ttm_sales average_ev_to_ttm_ebitda high_ev_to_ttm_ebitda low_ev_to_ttm_ebitda average_ev_to_ttm_ebit
        high_ev_to_ttm_ebit low_ev_to_ttm_ebit last_price high_price low_price enterprise_value
        average_enterprise_value high_enterprise_value low_enterprise_value shares_outstanding pe_ratio
        price_to_cash_flow average_price_to_cash_flow high_price_to_cash_flow low_price_to_cash_flow
        price_to_free_cash_flow average_price_to_free_cash_flow high_price_to_free_cash_flow
        low_price_to_free_cash_flow
    """.split(),
    "per_share": """
        shares_outstanding diluted_shares average_shares_basic revenue_per_share ebitda_per_share
        operating_income_per_share eps eps_continuing_operations diluted_eps diluted_eps_continuing_operations
        cash_and_short_term_investments_per_share book_value_per_share tangible_book_value_per_share
        cash_flow_per_share free_cash_flow_per_share
    """.split(),
    "ratios_credit": """
        short_and_long_term_debt short_term_borrowings long_term_borrowings total_debt_to_ebitda net_debt_to_ebitda
        total_debt_to_ebit net_debt_to_ebit common_equity_to_total_assets long_term_debt_to_total_equity
        long_term_debt_to_total_capital long_term_debt_to_total_assets total_debt_to_total_equity
        total_debt_to_total_capital total_debt_to_total_assets net_debt_to_shareholder_equity net_debt_to_capital
        ebitda ebitda_after_capex operating_income ebitda_to_interest_expense ebitda_minus_capex_to_interest_expense
        operating_income_to_interest_expense interest_expense
    """.split(),
    "ratios_liquidity": """
        cash_ratio current_ratio quick_ratio common_equity_to_total_assets long_term_debt_to_total_equity
        long_term_debt_to_total_capital long_term_debt_to_total_assets total_debt_to_total_equity
        total_debt_to_total_capital total_debt_to_total_assets altman_z_score cfo_to_avg_current_liabilities
        cash_flow_to_total_liabilities
    """.split(),
    "ratios_profitability": """
        return_on_assets gross_margin ebitda_margin operating_margin pretax_income_to_sales profit_margin
        net_income_to_common_margin return_on_capital incremental_operating_margin effective_tax_rate
        return_on_common_equity sustainable_growth_rate return_on_invested_capital
    """.split(),
    "ratios_working_capital": """
        accounts_receivable_turnover accounts_receivable_days cash_conversion_cycle inventory_to_cash_days
        accounts_payable_turnover accounts_payable_turnover_days inventory_turnover inventory_days inventories
        other_inventory
    """.split(),
    "ratios_yield_analysis": """
        enterprise_value ttm_after_tax_interest_expense ttm_free_cash_flow_to_firm_yield free_cash_flow_firm
        ttm_cash_from_operations ttm_free_cash_flow free_cash_flow_yield ttm_cash_from_financing
        shareholder_yield_cash_from_financing other_financing_activities cash_from_operations capital_yield
    """.split(),
}
