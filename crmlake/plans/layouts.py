"""Field lists of the CRM extracts and column layouts of the reports, as plain data.

A report layout is an ordered list of ``(output, source, kind)``. ``source`` is an export
field, or ``role.Field`` for an attribute looked up through a role join. ``kind`` names the
reader applied: ``text`` (unchanged), ``int``, ``float``, ``bool``, ``date`` (strict
yyyy-MM-dd), ``iso_date`` (date of an ISO timestamp), ``iso_ts`` (wall-clock second of an
ISO timestamp) or ``cast_date`` (format-free date).
"""

from __future__ import annotations

# The 166 contact fields the contact export lands, in export order.
CONTACT_FIELDS = [
    "Id", "Unique_ID__c", "Email", "Actual_Go_Live_date__c", "Churn_Date__c", "Specialty_Drop_Down__c",
    "Contact_Status__c", "Clinical_Account_Manager__c", "Site_Supervisor__c", "Patients_Per_Day__c",
    "Baseline_Scheduled_Patients_Per_Day__c", "Base_Monthly_Fee__c", "Total_Monthly_Fee__c",
    "Reimbursement_Per_Visit_MGMA__c", "Site__c", "Scribe_Partner__c", "EHR_Name_Picklist__c",
    "Clinician_Time_Zone__c", "Current_FTE__c", "FTE_Billing_Status__c",
    "Actual_Implementation_start_date__c", "Estimated_Go_Live_date__c",
    "Estimated_Implementation_start_date__c", "Planned_Go_Live_Date__c",
    "Planned_Implementation_Start_Date__c", "Workflow_Call_Date__c", "Kick_Off_Call_Date__c",
    "Primary_Reason_For_Delay__c", "Pre_Imp_Secondary_Cause_of_Delay__c", "No_of_Shifts_to_Go_Live__c",
    "Date_Clinician_Participation_Confirmed__c", "Primary_Implementation_Manager_Drop_Down__c",
    "Early_Go_Live__c", "Date_contract_signed__c", "Churn_Type__c", "Churn_Reason__c",
    "Adjusted_Baseline_Hours_Per_Month__c", "On_Hold_Start_Date__c", "On_Hold_End_Date__c", "FTE_Status__c",
    "PS_Assignment__c", "Provider_Tier_Overall__c", "Clinic_Days_Per_Week__c", "FTE__c", "Approval_Date__c",
    "Approved_Chart_Prep_Time_mins__c", "Approved_Chart_Finish_Time_mins__c",
    "Imp_Primary_Cause_of_Delay__c", "Imp_Secondary_Cause_of_Delay__c", "Transition_From__c",
    "Transition_To__c", "Forecasted_Pre_Transition_Start__c", "Actual_Pre_Transition_Start__c",
    "Forecasted_Transition_Start_Date__c", "Actual_Transition_Start_Date__c",
    "Forecasted_Transition_Completion_Date__c", "Actual_Transition_Completion_Date__c",
    "No_of_Shifts_to_Transition_Completion__c", "VIP_Customer__c", "Provider_s_Hardware_Status__c",
    "Multiplier_Effect__c", "Length_of_Workday_hours__c", "Hours_Per_Week__c", "Contract_Convention__c",
    "Standardization_Status__c", "Standardization_Status_Current__c",
    "Standardization_Status_Explanation__c", "OpEx_Assignment__c", "Pronunciation__c", "Gender__c",
    "Preferred_Method_Of_Contact__c", "Preferred_Name__c", "HomePhone", "Phone", "OtherPhone", "MobilePhone",
    "Position__c", "Title", "Last_Active_Directory_Change_date__c", "Service_Other_Notes__c",
    "Best_time_for_weekly_call__c", "Birthdate", "Primary_TAM__c", "Secondary_TAM__c",
    "On_Site_Support_Member__c", "On_Hold_Explanation__c", "Churn_Explanation__c",
    "Streaming_2_0_Cleardata__c", "Lenses__c", "Staffing_Reason__c", "Staffing_Approval_Status__c",
    "Shared_Plate__c", "Shared_Plate_User__c", "Day_1_Implementor_v2_drop_down__c", "Scribe_Location__c",
    "Additional_Hours_Fee__c", "Additional_Services_Fee__c", "Prepayment__c", "Initiation_Fee_Type__c",
    "Implementation_Fee__c", "Deposit__c", "Discounting__c", "One_Time_Discount__c",
    "Duration_Months_of_Discount__c", "Discount_on_Monthly_Rate__c", "Discount_Notes__c", "Billing_Terms__c",
    "Billing_Start_Date__c", "Billing_End_Date__c", "Paying__c", "Billing_Notes__c", "Specialty_Type__c",
    "PO__c", "MailingStreet", "Technical_Notes__c", "Notes_Included_Number_of_Notes__c",
    "Notes_Price_Per_Additional_Notes__c", "Product__c", "Extended_Staffing__c",
    "Provider_Tier_Change_Request__c", "Provider_Tier_Chge_Req_Effective_Date__c",
    "Provider_Tier_Chge_Req_Approval_Date__c", "Service_Credit_Request__c",
    "Service_Credit_Request_Effective_Date__c", "Date_Demographics_Confirmed__c", "Date_Scribe_Assigned__c",
    "WiFi_Audit_s_Start_Date__c", "WiFi_Audit_s_End_Date__c", "Last_Day_of_Revenue__c",
    "Minimum_Ramp_Up_Start__c", "Specialty_Category__c", "Mon_Cadence__c", "Tue_Cadence__c",
    "Wed_Cadence__c", "Thu_Cadence__c", "Fri_Cadence__c", "Sat_Cadence__c", "Sun_Cadence__c",
    "Mon_Contracted_Clinic_Hours_c__c", "Tue_Contracted_Clinic_hours__c", "Wed_Contracted_Clinic_Hours__c",
    "Thu_Contracted_Clinic_Hours__c", "Fri_Contracted_Clinic_Hours__c", "Sat_Contracted_Clinic_Hours__c",
    "Sun_Contracted_Clinic_Hours__c", "On_Hold_Category__c", "MDS_Manager__c", "Churn_Notification_Date__c",
    "HasOptedOutOfEmail", "Charged_on_hold_fee__c", "Suffix", "Churn_reason_Level_2__c", "AccountId",
    "FirstName", "LastName", "Name", "CreatedDate", "RecordTypeId",
    "Primary_Implementation_Consultant_Lookup__c", "Clinical_Account_Manager_Look_Up__c",
    "Partner_Performance_Manager_Lookup__c", "OpEx_Assignment_Look_Up__c", "Sales_Rep__c", "RecordTypeID__c",
    "Opportunity__c", "Enterprise_Account__c",
]

# The 122 opportunity fields the opportunity export lands, in export order.
OPPORTUNITY_FIELDS = [
    "Id", "Name", "OwnerId", "RecordTypeId", "Opportunity_Age__c", "Type", "AccountId", "Account_Type__c",
    "Active_or_Target_Opportunity__c", "Customer_Billing_Name__c", "Actual_ACV__c", "Amount",
    "Actual_ACV_Approved_by_Finance__c", "Approval_Status__c", "Product__c", "BDR_Marketing_Prospecting__c",
    "Billing_Point_of_Contact__c", "Budget__c", "Budget_Type__c", "CloseDate", "Closed_Lost_Explanation__c",
    "Closed_Lost_Reason__c", "Competition_Name__c", "Competition_Present__c",
    "Competition_Pricing_Details__c", "Contract_Signer__c", "Contract_Terms__c", "CreatedById",
    "Created_From_Lead__c", "Current_Documentation_Solution__c", "Current_User_Upgrade__c",
    "Customer_Point_of_Contact__c", "Customer_point_of_contact_Email__c",
    "Decision_Maker_Contact_Information__c", "Decision_Maker_Name__c", "Decision_Maker_Titles__c",
    "Opportunity_EHR__c", "Enterprise_Level_Deal__c", "Estimated_ACV_with_Pilot__c",
    "Total_ACV_for_Pilot_Only__c", "Revenue__c", "General_Notes__c", "How_Did_You_Hear_About_Us__c",
    "HubSpot_Original_Source__c", "HubSpot_Original_source_drill_down_1__c",
    "HubSpot_Original_source_drill_down_2__c", "Ideal_Start_Date__c", "Implementation_Fee__c",
    "Incentives_Given__c", "Incentives_Given_Details__c", "Industry_Segment__c", "LastModifiedById",
    "Lead_Owner__c", "Lead_Owner_Comments__c", "List_of_Products__c", "List_of_Users__c",
    "Marketing_Campaign__c", "Marketing_Channel__c", "Marketing_Content__c", "Marketing_Medium__c",
    "Marketing_Source__c", "Measures_of_Success__c", "Names_of_Initial_providers__c",
    "Names_of_initial_cohort_known__c", "Near_Term_Expansion_Possible__c", "New_Logo_Rubric_Review__c",
    "NextStep", "Next_Step_Due_Date__c", "Nurture_Reason__c", "Pilot_No_Pilot__c", "Probability",
    "Referer__c", "Referer_First_Name__c", "Referer_Last_Name__c", "Sales__c",
    "SalesLoft1__Primary_Contact__c", "Service_Order_Type__c", "Service_Order_Valid_Through__c",
    "SFDC_Lead_ID__c", "Source__c", "Source_2__c", "Total_Number_of_Doctors_In_Enterprise__c",
    "Forecasted_Revenue__c", "Weighted_Total_Users__c", "Users_Total__c", "Pilot_Pricing__c",
    "Pilot_Length__c", "Deposit__c", "Travel_Expense_Covered__c", "If_Travel_covered_input_amount__c",
    "Arrears__c", "Prepayment__c", "Average_Monthly_User_Value__c", "of_No_Shows__c", "Users_Remote_OUS__c",
    "Users_On_site__c", "Users_Remote_US__c", "Fiscal", "FiscalQuarter", "FiscalYear", "StageName",
    "High_Quality_Enterprise_Opp__c", "CreatedDate", "LastModifiedDate", "Clinic_Chart__c", "IsClosed",
    "Demo_Scheduled__c", "Description", "ForecastCategoryName", "HasOpportunityLineItem", "HasOpenActivity",
    "HasOverdueTask", "Include_in_90_Day_Forecast__c", "Invoicing_Type__c", "Is_Budget_Known__c",
    "LastActivityDate", "LeadSource", "Payment_Term__c", "Pricebook2Id", "Specialties__c",
    "Total_Pilot_ACV__c", "IsWon",
]

# Spreadsheet labels of the access roster and the lake columns they land as.
ROSTER_LABELS = {
    "ID": "id",
    "First Name": "first_name",
    "Last Name": "last_name",
    "DOB": "date_of_birth",
    "Scribe Email": "scribe_email",
    "Location": "location",
    "EHR": "ehr",
    "Account Name": "account_name",
    "Clinician Name": "clinician_name",
    "Ticket Status": "ticket_status",
    "Ticket #": "ticket_no",
}
# The header every roster tab must carry, by cell position c0..c11.
ROSTER_HEADER = [
    "ID", "First Name", "Last Name", "DOB", "Scribe Email", "Location", "EHR",
    "Account Name", "Clinician Name", "Ticket Status", "Ticket #", "Notes",
]

# Access roster report: lake column -> report column.
ROSTER_REPORT = [
    ("id", "id"),
    ("first_name", "first_name"),
    ("last_name", "last_name"),
    ("date_of_birth", "dob"),
    ("scribe_email", "scribe_email"),
    ("location", "location"),
    ("ehr", "ehr"),
    ("account_name", "account_name"),
    ("clinician_name", "clinician_name"),
    ("ticket_status", "ticket_status"),
    ("ticket_no", "ticket_no"),
]

# Scorecard header labels and the lake columns they land as.
SCORECARD_LABELS = {
    "True Positive Total": "TP",
    "False Positive Total": "FP",
    "False Negative Total": "FN",
    "Accuracy (Precision)": "accuracy_precision",
    "Coverage (Recall)": "coverage_recall",
    "f1": "f1",
}
SCORECARD_COUNTS = ("TP", "FP", "FN")
SCORECARD_COLUMNS = ["note_id", "note_section", "dataset", "TP", "FP", "FN", "accuracy_precision", "coverage_recall", "f1"]

# Role joins of the opportunity report: (role, foreign key, lookup table, looked-up fields).
OPPORTUNITY_LOOKUPS = [
    ("owner", "OwnerId", "users", ("Name",)),
    ("record_type", "RecordTypeId", "record_types", ("Name", "DeveloperName")),
    ("account", "AccountId", "accounts", ("Name",)),
    ("billing_contact", "Billing_Point_of_Contact__c", "contacts", ("Name",)),
    ("signer", "Contract_Signer__c", "contacts", ("Name",)),
    ("creator", "CreatedById", "users", ("Name",)),
    ("customer_contact", "Customer_Point_of_Contact__c", "contacts", ("Name",)),
    ("modifier", "LastModifiedById", "users", ("Name",)),
    ("outreach_contact", "SalesLoft1__Primary_Contact__c", "contacts", ("Name",)),
]

# The 105 columns of the opportunity report, in output order.
OPPORTUNITY_REPORT = [
    ("opportunity_id", "Id", "text"),
    ("opportunity_name", "Name", "text"),
    ("opportunity_owner", "owner.Name", "text"),
    ("opportunity_record_type", "record_type.Name", "text"),
    ("opportunity_record_type_name", "record_type.DeveloperName", "text"),
    ("opportunity_age", "Opportunity_Age__c", "int"),
    ("opportunity_type", "Type", "text"),
    ("account_name", "account.Name", "text"),
    ("account_type", "Account_Type__c", "text"),
    ("active_or_target_opportunity", "Active_or_Target_Opportunity__c", "text"),
    ("account_billing_name", "Customer_Billing_Name__c", "text"),
    ("actual_acv", "Actual_ACV__c", "float"),
    ("actual_ac_total_value_of_products", "Amount", "float"),
    ("actual_acv_approved_by_finance", "Actual_ACV_Approved_by_Finance__c", "bool"),
    ("approval_status", "Approval_Status__c", "text"),
    ("product", "Product__c", "text"),
    ("bdr_marketing_prospecting", "BDR_Marketing_Prospecting__c", "text"),
    ("billing_point_of_contact", "billing_contact.Name", "text"),
    ("budget", "Budget__c", "float"),
    ("budget_type", "Budget_Type__c", "text"),
    ("close_date", "CloseDate", "date"),
    ("closed_lost_explanation", "Closed_Lost_Explanation__c", "text"),
    ("closed_lost_reason", "Closed_Lost_Reason__c", "text"),
    ("competition_name", "Competition_Name__c", "text"),
    ("competition_present", "Competition_Present__c", "bool"),
    ("competition_pricing_details", "Competition_Pricing_Details__c", "text"),
    ("contract_signer", "signer.Name", "text"),
    ("contract_terms", "Contract_Terms__c", "text"),
    ("created_by", "creator.Name", "text"),
    ("created_from_lead", "Created_From_Lead__c", "bool"),
    ("current_documentation_solution", "Current_Documentation_Solution__c", "text"),
    ("current_user_upgrade", "Current_User_Upgrade__c", "text"),
    ("customer_point_of_contact", "customer_contact.Name", "text"),
    ("customer_point_of_contact_email", "Customer_point_of_contact_Email__c", "text"),
    ("decision_maker_contact_information", "Decision_Maker_Contact_Information__c", "text"),
    ("decision_maker_name", "Decision_Maker_Name__c", "text"),
    ("decision_maker_titles", "Decision_Maker_Titles__c", "text"),
    ("ehr_name", "Opportunity_EHR__c", "text"),
    ("enterprise_level_deal", "Enterprise_Level_Deal__c", "text"),
    ("estimated_acv_with_pilot", "Estimated_ACV_with_Pilot__c", "float"),
    ("estimated_acv_with_pilot_only", "Total_ACV_for_Pilot_Only__c", "float"),
    ("estimated_annual_contract_value_acv", "Revenue__c", "float"),
    ("general_notes", "General_Notes__c", "text"),
    ("how_did_you_hear_about_us", "How_Did_You_Hear_About_Us__c", "text"),
    ("hubspot_original_source", "HubSpot_Original_Source__c", "text"),
    ("hubspot_original_source_drill_down_1", "HubSpot_Original_source_drill_down_1__c", "text"),
    ("hubspot_original_source_drill_down_2", "HubSpot_Original_source_drill_down_2__c", "text"),
    ("ideal_start_date", "Ideal_Start_Date__c", "date"),
    ("implementation_fee", "Implementation_Fee__c", "float"),
    ("incentives_given", "Incentives_Given__c", "text"),
    ("incentives_given_details", "Incentives_Given_Details__c", "text"),
    ("industry_segment", "Industry_Segment__c", "text"),
    ("last_modified_by", "modifier.Name", "text"),
    ("lead_owner", "Lead_Owner__c", "text"),
    ("lead_owner_comments", "Lead_Owner_Comments__c", "text"),
    ("list_of_products", "List_of_Products__c", "text"),
    ("list_of_users", "List_of_Users__c", "text"),
    ("marketing_campaign", "Marketing_Campaign__c", "text"),
    ("marketing_channel", "Marketing_Channel__c", "text"),
    ("marketing_content", "Marketing_Content__c", "text"),
    ("marketing_medium", "Marketing_Medium__c", "text"),
    ("marketing_source", "Marketing_Source__c", "text"),
    ("measures_of_success", "Measures_of_Success__c", "text"),
    ("names_of_providers", "Names_of_Initial_providers__c", "text"),
    ("names_of_cohort_known", "Names_of_initial_cohort_known__c", "text"),
    ("near_term_expansion_possible", "Near_Term_Expansion_Possible__c", "text"),
    ("new_enterprise_rubric_review", "New_Logo_Rubric_Review__c", "text"),
    ("next_step", "NextStep", "text"),
    ("next_step_due_date", "Next_Step_Due_Date__c", "date"),
    ("nurture_reason", "Nurture_Reason__c", "text"),
    ("pilot_no_pilot", "Pilot_No_Pilot__c", "text"),
    ("probability", "Probability", "float"),
    ("referer", "Referer__c", "text"),
    ("referrer_first_name", "Referer_First_Name__c", "text"),
    ("referrer_last_name", "Referer_Last_Name__c", "text"),
    ("sales_tools_used", "Sales__c", "text"),
    ("salesloft_primary_contact", "outreach_contact.Name", "text"),
    ("service_order_type", "Service_Order_Type__c", "text"),
    ("service_order_valid_through", "Service_Order_Valid_Through__c", "date"),
    ("sfdc_lead_id", "SFDC_Lead_ID__c", "text"),
    ("source", "Source__c", "text"),
    ("source_2", "Source_2__c", "text"),
    ("total_no_of_doctors_in_enterprise", "Total_Number_of_Doctors_In_Enterprise__c", "int"),
    ("weighted_acv", "Forecasted_Revenue__c", "float"),
    ("weighted_total_users", "Weighted_Total_Users__c", "int"),
    ("total_users", "Users_Total__c", "int"),
    ("pilot_pricing", "Pilot_Pricing__c", "float"),
    ("pilot_length_no_of_day", "Pilot_Length__c", "int"),
    ("estimated_deposit_value", "Deposit__c", "float"),
    ("travel_expense_covered", "Travel_Expense_Covered__c", "bool"),
    ("if_travel_covered_estimated_amount", "If_Travel_covered_input_amount__c", "float"),
    ("arrears", "Arrears__c", "float"),
    ("prepayment", "Prepayment__c", "float"),
    ("average_monthly_user_value", "Average_Monthly_User_Value__c", "float"),
    ("no_of_noshows", "of_No_Shows__c", "int"),
    ("users_ous", "Users_Remote_OUS__c", "int"),
    ("users_onsite", "Users_On_site__c", "int"),
    ("users_us", "Users_Remote_US__c", "int"),
    ("fiscalperiod", "Fiscal", "text"),
    ("fiscalquarter", "FiscalQuarter", "int"),
    ("fiscalyear", "FiscalYear", "int"),
    ("stage", "StageName", "text"),
    ("high_quality_enterprise_opp", "High_Quality_Enterprise_Opp__c", "text"),
    ("createddate", "CreatedDate", "iso_date"),
    ("last_modified_date", "LastModifiedDate", "iso_ts"),
]

# Role joins of the contact report onto users: (role, foreign key, looked-up fields).
CONTACT_USER_LOOKUPS = [
    ("implementation", "Primary_Implementation_Consultant_Lookup__c", ("Name",)),
    ("account_manager", "Clinical_Account_Manager_Look_Up__c", ("Name", "Email")),
    ("partner_manager", "Partner_Performance_Manager_Lookup__c", ("Name",)),
    ("operations", "OpEx_Assignment_Look_Up__c", ("Name",)),
    ("sales", "Sales_Rep__c", ("Name",)),
]

# Account attributes attached to each contact: account field -> report column.
ACCOUNT_COLUMNS = [
    ("Id", "account_id"),
    ("Name", "account_name"),
    ("Type", "account_type"),
    ("Account_Type__c", "account_group"),
    ("ShippingCity", "shipping_city"),
    ("ShippingState", "shipping_state"),
    ("ShippingPostalCode", "shipping_postal_code"),
    ("Account_Status__c", "account_status"),
    ("ShippingStreet", "shipping_street"),
    ("BillingCity", "billing_city"),
    ("BillingState", "billing_state"),
    ("BillingPostalCode", "billing_postal_code"),
    ("BillingStreet", "billing_street"),
]

# The 152 contact fields the contact report carries under report names, in output order.
CONTACT_REPORT_FIELDS = [
    ("Id", "sf_id"),
    ("Unique_ID__c", "unique_id"),
    ("Email", "email"),
    ("Actual_Go_Live_date__c", "actual_steady_state"),
    ("Churn_Date__c", "churn_date"),
    ("Specialty_Drop_Down__c", "specialty"),
    ("Contact_Status__c", "customer_status"),
    ("Clinical_Account_Manager__c", "cam_name_old"),
    ("Site_Supervisor__c", "site_supervisor"),
    ("Patients_Per_Day__c", "baseline_patients_per_day"),
    ("Baseline_Scheduled_Patients_Per_Day__c", "baseline_scheduled_patient_per_day"),
    ("Base_Monthly_Fee__c", "base_monthly_fee"),
    ("Total_Monthly_Fee__c", "total_monthly_fee"),
    ("Reimbursement_Per_Visit_MGMA__c", "reimbursement_rer_visit_mgma"),
    ("Site__c", "enterprise_affiliation"),
    ("Scribe_Partner__c", "scribe_partner_site"),
    ("EHR_Name_Picklist__c", "ehr_name"),
    ("Clinician_Time_Zone__c", "clinician_timezone"),
    ("Current_FTE__c", "current_fte"),
    ("FTE_Billing_Status__c", "fte_billing_status"),
    ("Actual_Implementation_start_date__c", "actual_ramp_up_start"),
    ("Estimated_Go_Live_date__c", "forecasted_steady_state"),
    ("Estimated_Implementation_start_date__c", "forecasted_ramp_up_start"),
    ("Planned_Go_Live_Date__c", "planned_steady_state"),
    ("Planned_Implementation_Start_Date__c", "planned_ramp_up_start_date"),
    ("Workflow_Call_Date__c", "workflow_call_date"),
    ("Kick_Off_Call_Date__c", "kick_off_call"),
    ("Primary_Reason_For_Delay__c", "imp_primary_cause_of_delay"),
    ("Pre_Imp_Secondary_Cause_of_Delay__c", "imp_secondary_cause_of_delay"),
    ("No_of_Shifts_to_Go_Live__c", "no_of_shifts_to_steady_state"),
    ("Date_Clinician_Participation_Confirmed__c", "date_clinician_participation_confirmed"),
    ("Primary_Implementation_Manager_Drop_Down__c", "primary_implementation_manager_old"),
    ("Early_Go_Live__c", "early_steady_state"),
    ("Date_contract_signed__c", "date_contract_signed"),
    ("Churn_Type__c", "churn_type"),
    ("Churn_Reason__c", "churn_reason"),
    ("Adjusted_Baseline_Hours_Per_Month__c", "baseline_hours_per_month"),
    ("On_Hold_Start_Date__c", "onhold_start_date"),
    ("On_Hold_End_Date__c", "onhold_end_date"),
    ("FTE_Status__c", "fte_status"),
    ("PS_Assignment__c", "ps_assignment"),
    ("Provider_Tier_Overall__c", "provider_tier_overall"),
    ("Clinic_Days_Per_Week__c", "baseline_clinic_days_per_week"),
    ("FTE__c", "baseline_provider_fte"),
    ("Approval_Date__c", "approval_date"),
    ("Approved_Chart_Prep_Time_mins__c", "approved_chart_prep_time_mins"),
    ("Approved_Chart_Finish_Time_mins__c", "approved_chart_finish_time_mins"),
    ("Imp_Primary_Cause_of_Delay__c", "rampup_primary_cause_of_delay"),
    ("Imp_Secondary_Cause_of_Delay__c", "rampup_secondary_cause_of_delay"),
    ("Transition_From__c", "transition_from"),
    ("Transition_To__c", "transition_to"),
    ("Forecasted_Pre_Transition_Start__c", "forecasted_pre_transition_start"),
    ("Actual_Pre_Transition_Start__c", "actual_pre_transition_start"),
    ("Forecasted_Transition_Start_Date__c", "forecasted_transition_start"),
    ("Actual_Transition_Start_Date__c", "actual_transition_start"),
    ("Forecasted_Transition_Completion_Date__c", "forecasted_transition_completion"),
    ("Actual_Transition_Completion_Date__c", "actual_transition_completion"),
    ("No_of_Shifts_to_Transition_Completion__c", "no_of_shifts_to_transition_completion"),
    ("VIP_Customer__c", "vip_customer"),
    ("Provider_s_Hardware_Status__c", "hardware_type"),
    ("Multiplier_Effect__c", "multiplier_effect"),
    ("Length_of_Workday_hours__c", "baseline_length_of_workday"),
    ("Hours_Per_Week__c", "baseline_hours_per_week"),
    ("Contract_Convention__c", "contract_convention"),
    ("Standardization_Status__c", "standardization_status_planned"),
    ("Standardization_Status_Current__c", "standardization_status_current"),
    ("Standardization_Status_Explanation__c", "standardization_explanation"),
    ("OpEx_Assignment__c", "op_ex_assignment_old"),
    ("Pronunciation__c", "pronunciation"),
    ("Gender__c", "gender"),
    ("Preferred_Method_Of_Contact__c", "preferred_method_of_contact"),
    ("Preferred_Name__c", "preferred_name"),
    ("HomePhone", "home_phone"),
    ("Phone", "business_phone"),
    ("OtherPhone", "office_phone"),
    ("MobilePhone", "mobile"),
    ("Position__c", "position"),
    ("Title", "job_title"),
    ("Last_Active_Directory_Change_date__c", "last_active_directory_change_date"),
    ("Service_Other_Notes__c", "other_notes"),
    ("Best_time_for_weekly_call__c", "best_time_for_weekly_call"),
    ("Birthdate", "birth_date"),
    ("Primary_TAM__c", "primary_tam"),
    ("Secondary_TAM__c", "secondary_tam"),
    ("On_Site_Support_Member__c", "onsite_support_member"),
    ("On_Hold_Explanation__c", "on_hold_explanation"),
    ("Churn_Explanation__c", "churn_explanation"),
    ("Streaming_2_0_Cleardata__c", "streaming_2_0_cleardata"),
    ("Lenses__c", "lenses"),
    ("Staffing_Reason__c", "staffing_reason"),
    ("Staffing_Approval_Status__c", "staffing_approval_status"),
    ("Shared_Plate__c", "shared_plate"),
    ("Shared_Plate_User__c", "shared_plate_user"),
    ("Day_1_Implementor_v2_drop_down__c", "day_1_implementor"),
    ("Scribe_Location__c", "contracted_scribe_location"),
    ("Additional_Hours_Fee__c", "additional_hours_fee"),
    ("Additional_Services_Fee__c", "additional_services_fee"),
    ("Prepayment__c", "pre_payment"),
    ("Initiation_Fee_Type__c", "initiation_fee_type"),
    ("Implementation_Fee__c", "implementation_fee"),
    ("Deposit__c", "refundable_deposit"),
    ("Discounting__c", "discounting"),
    ("One_Time_Discount__c", "discount"),
    ("Duration_Months_of_Discount__c", "duration_months_of_discount"),
    ("Discount_on_Monthly_Rate__c", "monthly_rate_discount"),
    ("Discount_Notes__c", "discount_notes"),
    ("Billing_Terms__c", "billing_terms"),
    ("Billing_Start_Date__c", "billing_start_date"),
    ("Billing_End_Date__c", "billing_end_date"),
    ("Paying__c", "paying"),
    ("Billing_Notes__c", "billing_notes"),
    ("Specialty_Type__c", "specialty_type"),
    ("PO__c", "po"),
    ("MailingStreet", "mailing_street"),
    ("Technical_Notes__c", "technical_notes"),
    ("Notes_Included_Number_of_Notes__c", "included_notes"),
    ("Notes_Price_Per_Additional_Notes__c", "price_per_additional_notes"),
    ("Product__c", "product_line"),
    ("Extended_Staffing__c", "staffing_needs"),
    ("Provider_Tier_Change_Request__c", "provider_tier_change_request"),
    ("Provider_Tier_Chge_Req_Effective_Date__c", "provider_tier_change_req_effective_date"),
    ("Provider_Tier_Chge_Req_Approval_Date__c", "provider_tier_change_req_approval_date"),
    ("Service_Credit_Request__c", "service_credit_request"),
    ("Service_Credit_Request_Effective_Date__c", "service_credit_request_effective_date"),
    ("Date_Demographics_Confirmed__c", "date_demographics_confirmed"),
    ("Date_Scribe_Assigned__c", "date_scribe_assigned"),
    ("WiFi_Audit_s_Start_Date__c", "wifi_audit_start_date"),
    ("WiFi_Audit_s_End_Date__c", "wifi_audit_end_date"),
    ("Last_Day_of_Revenue__c", "last_day_of_revenue"),
    ("Minimum_Ramp_Up_Start__c", "first_ramp_up_start"),
    ("Specialty_Category__c", "specialty_category"),
    ("Mon_Cadence__c", "mon_cadence"),
    ("Tue_Cadence__c", "tue_cadence"),
    ("Wed_Cadence__c", "wed_cadence"),
    ("Thu_Cadence__c", "thu_cadence"),
    ("Fri_Cadence__c", "fri_cadence"),
    ("Sat_Cadence__c", "sat_cadence"),
    ("Sun_Cadence__c", "sun_cadence"),
    ("Mon_Contracted_Clinic_Hours_c__c", "mon_contracted_clinic_hours"),
    ("Tue_Contracted_Clinic_hours__c", "tue_contracted_clinic_hours"),
    ("Wed_Contracted_Clinic_Hours__c", "wed_contracted_clinic_hours"),
    ("Thu_Contracted_Clinic_Hours__c", "thu_contracted_clinic_hours"),
    ("Fri_Contracted_Clinic_Hours__c", "fri_contracted_clinic_hours"),
    ("Sat_Contracted_Clinic_Hours__c", "sat_contracted_clinic_hours"),
    ("Sun_Contracted_Clinic_Hours__c", "sun_contracted_clinic_hours"),
    ("On_Hold_Category__c", "on_hold_category"),
    ("MDS_Manager__c", "mds_manager"),
    ("Churn_Notification_Date__c", "churn_notification_date"),
    ("HasOptedOutOfEmail", "email_opt_out_flag"),
    ("Charged_on_hold_fee__c", "on_hold_fee_yn"),
    ("Suffix", "credentials"),
    ("Churn_reason_Level_2__c", "churn_reason_detail"),
]

# Fields of the opportunity report read through each lenient reader.
OPPORTUNITY_INT_FIELDS = [src for _, src, kind in OPPORTUNITY_REPORT if kind == "int"]
OPPORTUNITY_FLOAT_FIELDS = [src for _, src, kind in OPPORTUNITY_REPORT if kind == "float"]
OPPORTUNITY_BOOL_FIELDS = [src for _, src, kind in OPPORTUNITY_REPORT if kind == "bool"]
OPPORTUNITY_DATE_FIELDS = [src for _, src, kind in OPPORTUNITY_REPORT if kind == "date"]
