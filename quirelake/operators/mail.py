"""Recipient engagement reporting for email campaigns."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelake.functions.dates import date_text
from quirelake.operators.merge import first_per_key

# Logged statuses: QR code opened, text link clicked, image link clicked.
QR_CODE = "開啟 qrcode"
TEXT_LINK = "點擊文字連結"
IMAGE_LINK = "點擊圖片連結"
# Reported labels: questionnaire clicked, link clicked, answer clicked.
QUESTIONNAIRE = "點擊問卷"
LINK = "點擊連結"
ANSWER = "點擊答案"
QUESTIONNAIRE_TARGET = "questionnaire_option"
# Subject lines of login notifications and other non-campaign emails.
EXCLUDED_SUBJECTS = ("登入通知信", "衝撞系")

EVENT_DEDUP_KEYS = ("campaign_id", "email", "click_type", "target", "device")


def build_click_report(
    events: DataFrame,
    excluded_subjects: Collection[str] = EXCLUDED_SUBJECTS,
    time_zone: str = "Asia/Taipei",
) -> DataFrame:
    """Label clicks by type and deduplicate on EVENT_DEDUP_KEYS, keeping the first event.

    Events with a null timestamp or an excluded subject are filtered out after deduplication, so a
    later duplicate never replaces a first event that was filtered out.
    """
    status = F.col("status")
    target = F.col("metadata.target")
    is_click = target.isNotNull() & status.isin(QR_CODE, TEXT_LINK, IMAGE_LINK)
    is_questionnaire = is_click & target.contains(QUESTIONNAIRE_TARGET)
    labelled = events.select(
        *("id", "campaign_id", "subject", "email"),
        F.when(is_questionnaire, QUESTIONNAIRE)
        .when(is_click, LINK)
        .otherwise(status)
        .alias("status"),
        F.when(is_questionnaire & (status == TEXT_LINK), ANSWER)
        .otherwise(status)
        .alias("click_type"),
        *("metadata.target", "metadata.device", "created_at"),
    )
    is_allowed_subject = F.col("subject").isNull() | ~F.col("subject").isin(
        list(excluded_subjects)
    )
    return (
        first_per_key(labelled, EVENT_DEDUP_KEYS, ["id"])
        .filter(F.col("created_at").isNotNull() & is_allowed_subject)
        .withColumn("create_date", date_text(F.col("created_at"), time_zone))
        .drop("created_at")
    )
