-- The application table projected to its 35 contract columns in contract order.
SELECT
    SK_ID_CURR, TARGET, NAME_CONTRACT_TYPE, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, AMT_INCOME_TOTAL,
    CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, CNT_CHILDREN, CNT_FAM_MEMBERS, NAME_FAMILY_STATUS,
    NAME_EDUCATION_TYPE, NAME_INCOME_TYPE, OCCUPATION_TYPE, ORGANIZATION_TYPE, NAME_HOUSING_TYPE,
    DAYS_BIRTH, DAYS_EMPLOYED, DAYS_REGISTRATION, DAYS_ID_PUBLISH, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3,
    OBS_30_CNT_SOCIAL_CIRCLE, DEF_30_CNT_SOCIAL_CIRCLE, OBS_60_CNT_SOCIAL_CIRCLE, DEF_60_CNT_SOCIAL_CIRCLE,
    AMT_REQ_CREDIT_BUREAU_HOUR, AMT_REQ_CREDIT_BUREAU_DAY, AMT_REQ_CREDIT_BUREAU_WEEK,
    AMT_REQ_CREDIT_BUREAU_MON, AMT_REQ_CREDIT_BUREAU_QRT, AMT_REQ_CREDIT_BUREAU_YEAR
FROM application
